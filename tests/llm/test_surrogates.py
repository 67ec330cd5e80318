"""Surrogates: what is found, what they look like, and that none are shared."""

import random
import re

from tallyspark.llm import surrogates

# All values below are made up for the test.
TEXTS = {
    1: "Write to jo.Ann7@mail3.example.com or +1 (233) 555-0271; again 233-555-0271.",
    2: "Card 4539 1488 0343 6467, same as 4539148803436467, not 4539148803436468. Host 10.0.255.7, no 1.2.3.999.",
    3: 'token = "2abc3ff2ca8fb1e4c565a0eb63815530a948bdde" TOKEN = "2ABC3FF2CA8FB1E4C565A0EB63815530A948BDDE"',
    4: "Maria Keller met Peter Olsen; Иван Волков saw Maria Keller. SSN 078-05-1120",
    5: "Nothing here: 12345678, 3.14, e@, version 1.2.3 and Peter alone.",
    6: None,
    7: "",
}


def run(make_docs, key="k"):
    return surrogates.replace_personal_data(make_docs(TEXTS.items()), key)


def test_surrogates_keep_kind_format_and_identity(make_docs):
    rows = {r.doc_id: r for r in run(make_docs).collect()}
    assert [[x.kind for x in rows[i].replaced] for i in range(1, 8)] == [
        ["email", "phone", "phone"], ["card", "card", "address"], ["secret", "secret"],
        ["name", "name", "name", "name", "number"], [], [], []]
    assert [rows[i].text for i in (5, 6, 7)] == [TEXTS[i] for i in (5, 6, 7)]
    found = {i: [x.surrogate for x in rows[i].replaced] for i in rows}
    assert re.fullmatch(r"[a-z]{2}\.[A-Z][a-z]{2}\d@[a-z]{4}\d\.[a-z]{7}\.com", found[1][0])
    assert re.fullmatch(r"\+1 \(\d{3}\) \d{3}-\d{4}", found[1][1]) and found[1][1][4:].replace(") ", "-") == found[1][2]
    assert found[2][0].replace(" ", "") == found[2][1] and surrogates.check_digit(found[2][1][:-1]) == found[2][1][-1]
    assert "4539148803436468" in rows[2].text and "1.2.3.999" in rows[2].text
    assert found[3][0].upper() == found[3][1] and re.fullmatch("[0-9a-f]{40}", found[3][0])
    assert found[4][0] == found[4][3] and found[4][0].split()[0] in surrogates.GIVEN_NAMES[0]
    assert found[4][1].split()[0] in surrogates.GIVEN_NAMES[1] and found[4][2].split()[0] in surrogates.GIVEN_NAMES[3]
    for i, text in TEXTS.items():
        for m in surrogates.PATTERN.finditer(text or ""):
            if not (m.lastgroup == "card" and m["card"][-1] == "8"):
                assert m[m.lastgroup] not in rows[i].text
    assert surrogates.surrogate_collisions(run(make_docs)).collect() == []
    assert {r.doc_id: r.text for r in run(make_docs, "other").collect()}[1] != rows[1].text


def replaced_in(make_docs, texts):
    """For each text, what is left of it and the kinds of what was replaced."""
    rows = surrogates.replace_personal_data(make_docs(enumerate(texts)), "k").collect()
    assert surrogates.surrogate_collisions(surrogates.replace_personal_data(make_docs(enumerate(texts)), "k")).collect() == []
    return [(r.text, [x.kind for x in r.replaced]) for r in sorted(rows, key=lambda r: r.doc_id)]


def test_secrets_are_replaced_up_to_their_end(make_docs):
    # All secrets are made up for the test.
    long = "".join(random.Random(4).choices("abcdefgh0123456789XYZ", k=20000))
    values = [long, long[:-1] + "q", "eyJhbGci.eyJzdWIi.c2lnbmF0dXJl", "cGFzc3dvcmQ==", "P4sswd$words7%x9", "pass'word77"]
    texts = [f"token={v}. Then" for v in values] + [f'api_key: "{v}", then' for v in [*values[:5], "correct horse battery"]]
    got = replaced_in(make_docs, texts)
    for text, (left, kinds) in zip(texts, got):
        assert kinds == ["secret"] and len(left) == len(text) and left[-6:] == text[-6:]
        parts = [(a, b) for a, b in zip(re.findall("[A-Za-z0-9]{5,}", text), re.findall("[A-Za-z0-9]{5,}", left)) if a not in ("token", "api")]
        assert parts and all(a != b for a, b in parts)
        assert not any(text[i:i + 16] == left[i:i + 16] for i in range(16, len(text) - 24, 16))
    assert replaced_in(make_docs, ["password: ********, token: short"]) == [("password: ********, token: short", [])]


def test_numbers_beside_each_other_are_all_found(make_docs):
    # All numbers are made up for the test.
    cases = {
        "078-05-1120 078-05-1121": ["number", "number"],
        "4711 233-555-0271": ["phone"],
        "4712 4539 1488 0343 6467": ["card"],
        "4539 1488 0343 6467 13": ["card"],
        "12 4539148803436467 078-05-1120": ["card", "number"],
        "11 12 13 14 15 16 17 18 19 20 21 22 23 24 25 26": [],
    }
    got = replaced_in(make_docs, cases)
    assert [kinds for _, kinds in got] == list(cases.values())
    for text, (left, kinds) in zip(cases, got):
        assert not kinds or not {x for x in re.split(" ", text) if len(x) > 4} & set(left.split(" "))


def test_names_of_many_kinds_are_replaced(make_docs):
    # All persons are made up for the test.
    names = ["James Smith", "Sophie Dubois", "Mary Ann O'Neill", "John F. Carter", "Jean-Pierre Martin", "Ludwig van der Berg",
             "Grace Miller", "Светлана Орлова", "Priya Raman-Iyer"]
    titled = ["Dr. Xolani Dlamini", "Mrs Okonkwo", "Prof. James Smith"]
    none = ["Grace And", "Virginia State", "Apache License", "Sophie went"]
    got = replaced_in(make_docs, [f"so {n}, then" for n in names + titled + none])
    assert [kinds for _, kinds in got] == [["name"]] * 12 + [[]] * 4
    for name, (left, _) in zip(names + titled, got):
        assert not set(re.findall(r"[^\W\d_]{3,}", name)) - {"Mrs", "Prof"} & set(re.findall(r"[^\W\d_]{3,}", left))
    assert got[0][0][3:] == got[11][0][9:]
    every = [n for group in surrogates.GIVEN_NAMES for n in group]
    assert len(every) == len({n.lower() for n in every})


def test_international_phones_are_replaced(make_docs):
    # All numbers are made up for the test.
    phones = ["+44 20 7946 0958", "+442079460958", "0044 20 7946 0958", "+44 (0)20 7946 0958", "+33 1 42 68 53 00", "+33142685300",
              "+49 (30) 901820", "+353 1 555 0199", "+7 912 345-67-89", "+1 233 555 0271", "(233) 555-0271"]
    # Where numbers of a country differ in length, only a mark can end them.
    ends = [", 12 times" if p.startswith(("+49", "+353")) else " 12 times" for p in phones]
    got = replaced_in(make_docs, [f"call {p}{end}" for p, end in zip(phones, ends)])
    assert [kinds for _, kinds in got] == [["phone"]] * len(phones)
    assert all(text.endswith(end) for (text, _), end in zip(got, ends))
    left = [text[5:-len(end)] for (text, _), end in zip(got, ends)]
    assert all(a != b and re.sub("[0-9]", "0", a) == re.sub("[0-9]", "0", b) for a, b in zip(phones, left))
    own = [surrogates.subscriber(p)[1] for p in left]
    assert len(set(own[:4])) == 1 and own[4] == own[5] and own[9] == own[10] and left[4].startswith("+33 ")


def test_permutation_has_no_shared_and_no_fixed_values():
    permute = surrogates.Permutation("key")
    for size in (2, 3, 10, 257, 1000):
        out = [permute.of(x, size, "t") for x in range(size)]
        assert sorted(out) == list(range(size)) and all(a != b for a, b in enumerate(out))
