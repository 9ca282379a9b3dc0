-- Enriched event fact in DuckDB SQL over the input tables registered as views.
-- It states the same rules as the Spark jobs and serves as their test: file
-- load order, timestamp shapes, merge, identity, label rules, Berlin local time,
-- session sequence, organisation as of the event month, story catalog with
-- soft deletes and Delete-click reconciliation, and the exclusion reason.
with
files as (
  select file_name, modified_at,
         try_strptime(regexp_extract(file_name, '_(\d{4}_\d{2}_\d{2})(?:\.[^./_]*)?$', 1),
                      '%Y_%m_%d')::date as date_suffix
  from export_files
),
ordered_files as (
  select file_name,
         row_number() over (order by date_suffix is null, date_suffix,
                            case when date_suffix is null then modified_at end, file_name) as load_order
  from files
),
shaped as (
  select r.*, trim(r.timestamp_utc) as t_raw,
    case
      when regexp_full_match(trim(r.timestamp_utc), '(\d{2})/(\d{2})/(\d{4})(?: (\d{2}):(\d{2})(?::(\d{2})(?:\.(\d+))?)?)?')
        then regexp_replace(trim(r.timestamp_utc), '^(\d{2})/(\d{2})/(\d{4})(?: (\d{2}):(\d{2})(?::(\d{2})(?:\.(\d+))?)?)?$', '\3-\2-\1|\4|\5|\6|\7')
      when regexp_full_match(trim(r.timestamp_utc), '(\d{2})\.(\d{2})\.(\d{4})(?: (\d{2}):(\d{2})(?::(\d{2}))?)?')
        then regexp_replace(trim(r.timestamp_utc), '^(\d{2})\.(\d{2})\.(\d{4})(?: (\d{2}):(\d{2})(?::(\d{2}))?)?$', '\3-\2-\1|\4|\5|\6|')
      when regexp_full_match(trim(r.timestamp_utc), '(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2}):(\d{2})(?:\.(\d+))?)?Z?')
        then regexp_replace(trim(r.timestamp_utc), '^(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2}):(\d{2})(?:\.(\d+))?)?Z?$', '\1-\2-\3|\4|\5|\6|\7')
    end as parts
  from export_rows r
),
parsed as (
  select *,
    try_strptime(
      string_split(parts, '|')[1] || ' '
      || coalesce(nullif(string_split(parts, '|')[2], ''), '00') || ':'
      || coalesce(nullif(string_split(parts, '|')[3], ''), '00') || ':'
      || coalesce(nullif(string_split(parts, '|')[4], ''), '00') || '.'
      || rpad(left(string_split(parts, '|')[5], 6), 6, '0'),
      '%Y-%m-%d %H:%M:%S.%f') as ts
  from shaped
),
canon as (
  select p.source_file, p.ts as "timestamp", p.name, p.client_CountryOrRegion,
         p.user_Id as user_id, p.session_Id as session_id, p.CP_GPN, p.CP_Email,
         p.CP_Link_label, p.CP_Link_Type, p.CP_PageURL, p.CP_ContentType, f.load_order
  from parsed p left join ordered_files f on f.file_name = p.source_file
),
winners as (
  select "timestamp", user_id, session_id, name, max(load_order) as winner
  from canon
  where "timestamp" is not null and user_id is not null and session_id is not null and name is not null
  group by all
),
merged as (
  select c.* exclude (load_order)
  from canon c
  left join winners w
    on w."timestamp" = c."timestamp" and w.user_id = c.user_id
   and w.session_id = c.session_id and w.name = c.name
  where c."timestamp" is null or c.user_id is null or c.session_id is null or c.name is null
     or c.load_order is not distinct from w.winner
),
identified as (
  select m.*, m.CP_Link_label as label,
    case when length(nullif(regexp_replace(trim(m.CP_GPN), '\.0$', ''), '')) < 8
         then lpad(nullif(regexp_replace(trim(m.CP_GPN), '\.0$', ''), ''), 8, '0')
         else nullif(regexp_replace(trim(m.CP_GPN), '\.0$', ''), '') end as gpn
  from merged m
),
classified as (
  select i.*, sha256(i.gpn) as person_hash,
    nullif(regexp_extract(i.label, '^([0-9]+)', 1), '') as story_id,
    case
      when contains(lower(i.label), 'share your story') then 'Open Form'
      when contains(lower(i.label), 'submit') then 'Submit'
      when contains(lower(i.label), 'send invite') then 'Send Invite'
      when contains(lower(i.label), 'invite your colleagues') then 'Open Invite'
      when contains(lower(i.label), 'cancel') then 'Cancel'
      when regexp_full_match(i.label, '[0-9]+Yes') then 'Delete'
      when contains(lower(i.label), 'read') then 'Read'
      when contains(lower(i.label), 'like') then 'Like'
      else 'Other'
    end as action_type,
    timezone('Europe/Berlin', timezone('UTC', i."timestamp")) as timestamp_cet
  from identified i
),
localised as (
  select c.*,
    cast(c.timestamp_cet as date) as session_date,
    cast(hour(c.timestamp_cet) as integer) as event_hour,
    dayname(c.timestamp_cet) as event_weekday,
    cast(isodow(c.timestamp_cet) as integer) as event_weekday_num,
    coalesce(strftime(c.timestamp_cet, '%Y-%m-%d'), '') || '_' || coalesce(c.user_id, '')
      || '_' || coalesce(c.session_id, '') as session_key
  from classified c
),
windowed as (
  select l.*,
    row_number() over w as event_order,
    lag(l.name) over w as prev_event,
    lag(l."timestamp") over w as prev_ts,
    lead(l."timestamp") over w as next_ts,
    lead(1) over w as has_next,
    lead(l.action_type) over w as next_action,
    lead(l.story_id) over w as next_story_id
  from localised l
  window w as (partition by l.session_key
               order by l."timestamp" asc nulls first, l.label asc nulls first,
                        l.source_file asc nulls first, l.name asc nulls first,
                        l.client_CountryOrRegion asc nulls first, l.user_id asc nulls first,
                        l.session_id asc nulls first, l.CP_GPN asc nulls first,
                        l.CP_Email asc nulls first, l.CP_Link_Type asc nulls first,
                        l.CP_PageURL asc nulls first, l.CP_ContentType asc nulls first)
),
sequenced as (
  select w.* exclude (prev_ts, next_ts, has_next, next_action, next_story_id),
    (epoch_us(w."timestamp") // 1000) - (epoch_us(w.prev_ts) // 1000) as ms_since_prev_event,
    case
      when w.prev_ts is null then 'First Event'
      when (epoch_us(w."timestamp") // 1000) - (epoch_us(w.prev_ts) // 1000) < 500 then '< 0.5s'
      when (epoch_us(w."timestamp") // 1000) - (epoch_us(w.prev_ts) // 1000) < 1000 then '0.5-1s'
      when (epoch_us(w."timestamp") // 1000) - (epoch_us(w.prev_ts) // 1000) < 2000 then '1-2s'
      when (epoch_us(w."timestamp") // 1000) - (epoch_us(w.prev_ts) // 1000) < 5000 then '2-5s'
      when (epoch_us(w."timestamp") // 1000) - (epoch_us(w.prev_ts) // 1000) < 10000 then '5-10s'
      when (epoch_us(w."timestamp") // 1000) - (epoch_us(w.prev_ts) // 1000) < 30000 then '10-30s'
      when (epoch_us(w."timestamp") // 1000) - (epoch_us(w.prev_ts) // 1000) < 60000 then '30-60s'
      else '> 60s'
    end as time_since_prev_bucket,
    case when w.action_type = 'Read' and w.next_ts is not null
         then least(((epoch_us(w.next_ts) // 1000) - (epoch_us(w."timestamp") // 1000)) / 1000.0, 300.0) end as read_duration_sec,
    case when w.action_type = 'Read' then
      case when w.has_next is null then '(session end)'
           when w.next_action is null then '(unknown)'
           else w.next_action end end as read_next_action,
    case when w.action_type = 'Read' then w.next_story_id end as read_next_story_id
  from windowed w
),
snap_rows as (
  select o.*, o.snapshot_year * 100 + o.snapshot_month as m,
    case when length(nullif(regexp_replace(trim(o.gpn), '\.0$', ''), '')) < 8
         then lpad(nullif(regexp_replace(trim(o.gpn), '\.0$', ''), ''), 8, '0')
         else nullif(regexp_replace(trim(o.gpn), '\.0$', ''), '') end as person
  from org_snapshots o
),
snaps as (
  select person as gpn, m,
    max(gcrs_division_desc) as visitor_division, max(gcrs_unit_desc) as visitor_unit,
    max(gcrs_area_desc) as visitor_area, max(gcrs_sector_desc) as visitor_sector,
    max(gcrs_segment_desc) as visitor_segment, max(gcrs_function_desc) as visitor_function,
    max(ou_code) as visitor_ou_code, max(work_location_country) as visitor_country,
    max(work_location_region) as visitor_region, max(job_title) as visitor_job_title,
    max(job_family) as visitor_job_family, max(management_level) as visitor_management_level,
    max(cost_center) as visitor_cost_center
  from snap_rows
  where person is not null and m is not null
  group by person, m
),
with_month as (
  select s.*, year(s."timestamp") * 100 + month(s."timestamp") as event_month from sequenced s
),
with_base as (
  select e.*, b.m as base_m
  from with_month e asof left join snaps b on e.gpn = b.gpn and e.event_month >= b.m
),
with_next as (
  select e.*, n.m as next_m
  from with_base e asof left join snaps n on e.gpn = n.gpn and e.event_month < n.m
),
visited as (
  select e.*,
    coalesce(b.visitor_division, n.visitor_division) as visitor_division,
    coalesce(b.visitor_unit, n.visitor_unit) as visitor_unit,
    coalesce(b.visitor_area, n.visitor_area) as visitor_area,
    coalesce(b.visitor_sector, n.visitor_sector) as visitor_sector,
    coalesce(b.visitor_segment, n.visitor_segment) as visitor_segment,
    coalesce(b.visitor_function, n.visitor_function) as visitor_function,
    coalesce(b.visitor_ou_code, n.visitor_ou_code) as visitor_ou_code,
    coalesce(b.visitor_country, n.visitor_country) as visitor_country,
    coalesce(b.visitor_region, n.visitor_region) as visitor_region,
    coalesce(b.visitor_job_title, n.visitor_job_title) as visitor_job_title,
    coalesce(b.visitor_job_family, n.visitor_job_family) as visitor_job_family,
    coalesce(b.visitor_management_level, n.visitor_management_level) as visitor_management_level,
    coalesce(b.visitor_cost_center, n.visitor_cost_center) as visitor_cost_center
  from with_next e
  left join snaps b on b.gpn = e.gpn and b.m = e.base_m
  left join snaps n on n.gpn = e.gpn and n.m = e.next_m
),
listed as (
  select l.*, trim(l.ID) as story_id,
    row_number() over (partition by trim(l.ID) order by l.list_date desc, l.ID, l.Story) as rn
  from story_list l
  where trim(l.ID) <> ''
),
exports as (
  select list_date, lead(list_date) over (order by list_date) as next_list_date,
         max(list_date) over () as newest_list_date
  from (select distinct list_date from story_list)
),
titles as (
  select trim(ID) as story_id, min(Title) as lookup_title
  from story_titles where Title is not null and trim(ID) <> '' group by 1
),
authors as (
  select lower(trim(e_mail_address)) as email,
    max(work_location_country) as author_country, max(gcrs_sector_desc) as author_business_sector,
    max(gcrs_area_desc) as author_area, max(gcrs_unit_desc) as author_unit
  from org_snapshots
  where snapshot_year * 100 + snapshot_month = (select max(snapshot_year * 100 + snapshot_month) from org_snapshots)
    and e_mail_address is not null
  group by 1
),
refreshed as (
  select l.story_id,
    coalesce(l.Story_Title, t.lookup_title) as story_title,
    cast(try_strptime(l.Created, ['%Y-%m-%dT%H:%M:%SZ', '%d/%m/%Y %H:%M', '%d/%m/%Y', '%Y-%m-%d']) as date) as created,
    case when l.list_date < x.newest_list_date then 'deleted'
         when try_cast(l.Status_Id as integer) = 1 then 'active'
         when try_cast(l.Status_Id as integer) = 2 then 'deleted'
         else 'pending' end as status,
    case when l.list_date < x.newest_list_date
              and coalesce(try_cast(l.Status_Id as integer), -1) <> 2 then x.next_list_date
         when try_cast(l.Status_Id as integer) = 2
           then cast(try_strptime(l.Modified, ['%Y-%m-%dT%H:%M:%SZ', '%d/%m/%Y %H:%M', '%d/%m/%Y', '%Y-%m-%d']) as date)
    end as deleted_date
  from listed l
  join exports x on x.list_date = l.list_date
  left join titles t on t.story_id = l.story_id
  where l.rn = 1
),
deletes as (
  select story_id, min(cast("timestamp" as date)) as first_delete,
    first(person_hash order by "timestamp" asc nulls last, person_hash asc nulls last) as actor
  from visited
  where action_type = 'Delete' and story_id is not null
  group by story_id
),
catalog as (
  select r.story_id, r.story_title, r.created, r.status = 'active' as approved,
    case when r.status <> 'active' and d.story_id is not null
              and (r.status <> 'deleted' or r.deleted_date is null or r.deleted_date > d.first_delete)
         then 'deleted' else r.status end as status,
    case when r.status <> 'active' and d.story_id is not null
              and (r.status <> 'deleted' or r.deleted_date is null or r.deleted_date > d.first_delete)
         then d.first_delete else r.deleted_date end as deleted_date
  from refreshed r left join deletes d on d.story_id = r.story_id
),
storied as (
  select v.*, c.story_title, c.status as story_status, c.deleted_date as story_deleted_date
  from visited v
  left join catalog c on c.story_id = v.story_id and c.status in ('active', 'deleted')
),
enriched_events as (
  select
    "timestamp", name, client_CountryOrRegion, user_id, session_id, label, person_hash, story_id,
    action_type, timestamp_cet, session_date, session_key, event_hour, event_weekday,
    event_weekday_num, visitor_division, visitor_unit, visitor_area, visitor_sector,
    visitor_segment, visitor_function, visitor_ou_code, visitor_country, visitor_region,
    visitor_job_title, visitor_job_family, visitor_management_level, visitor_cost_center,
    cast(event_order as bigint) as event_order, prev_event,
    cast(ms_since_prev_event as bigint) as ms_since_prev_event, time_since_prev_bucket,
    cast(read_duration_sec as double) as read_duration_sec, read_next_action, read_next_story_id,
    story_title, story_status, story_deleted_date,
    case
      when action_type = 'Other' then 'Other'
      when action_type = 'Cancel' then 'Cancel'
      when story_title is null
           and action_type not in ('Open Form', 'Submit', 'Send Invite', 'Open Invite', 'Delete')
        then 'No story title'
      when story_deleted_date is not null and cast("timestamp" as date) > story_deleted_date
        then 'Post-delete'
      when story_id is null
           and action_type not in ('Open Form', 'Submit', 'Send Invite', 'Open Invite', 'Delete')
        then 'No story ID'
    end as exclusion_reason
  from storied
)
select * from enriched_events
