"""The fast search for personal data finds what the whole patterns find."""

import random

from storylens.llm import surrogates

# Fragments made up for the test.
PIECES = [
    "Mr", "Mrs.", "Ms ", "г-н ", "Anna", "Bo-Li", "Иван", " ", "_", "%", ".", "-", "+", "(", ")", "@", "a.b", "x@y.test",
    "12", "555", "1234", "٣", "1.2.3.4", "4111 1111 1111 1111", "123-45-6789", "(555) 123-4567", "+41 44 123 45 67",
]


def test_search_equals_plain_scans():
    chance = random.Random(1)
    searches = (
        (surrogates._emails, surrogates.EMAIL), (surrogates._numbers, surrogates.NUMBER),
        (surrogates._persons, surrogates.PERSON),
    )
    for _ in range(20_000):
        text = "".join(chance.choices(PIECES, k=chance.randint(0, 12)))
        for search, pattern in searches:
            assert [m.span() for m in search(text)] == [m.span() for m in pattern.finditer(text)], text


def test_one_person_has_one_surrogate():
    # Made-up people.
    text = (
        "Mr John Smith came. Mr Smith said: Smith's car, SMITH, a smith. Mr and Mrs Berg-Lund met John;"
        " Berg-Lund left. Smith@x.test"
    )
    fresh, found = surrogates.replace_entities(text, b"key", {})
    john, smith = fresh.split()[1:3]
    smith = smith.rstrip(".")
    berg = fresh.split("Mrs ")[1].split()[0]
    assert found == 9 and len({john, smith, berg, "John", "Smith", "Berg-Lund"}) == 6
    assert fresh.rpartition(" ")[0] == (
        f"Mr {john} {smith} came. Mr {smith} said: {smith}'s car, {smith.upper()}, a smith."
        f" Mr and Mrs {berg} met {john}; {berg} left."
    )
    assert fresh.endswith(".example.org")


def test_numbers_in_digits_of_any_script():
    # Made-up numbers.
    numbers = ["123-45-6789", "4111 1111 1111 1111", "192.168.0.1", "(555) 123-4567", "+41 44 123 45 67"]
    for zero in "٠０०":
        script = str.maketrans("0123456789", "".join(chr(ord(zero) + n) for n in range(10)))
        for number in numbers:
            plain, found = surrogates.replace_entities(f"no {number}!", b"key", {})
            assert found == 1 and number not in plain
            assert surrogates.replace_entities(f"no {number.translate(script)}!", b"key", {}) == (plain.translate(script), 1)
