import random
import re
import time

from flowprep.llm.personal_data import KINDS, _mentions, find_personal_data, fixed_forms


def plain_search(text):
    """The four forms by their patterns, as they are defined."""
    def digits(m):
        return re.sub("[^0-9]", "", m.group())

    def luhn(number):
        return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(number[::-1])) % 10 == 0
    forms = [(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.group().split("."))),
             (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
             (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15)]
    return sorted((m.start(), kind, m.end()) for kind, (p, check) in enumerate(forms) for m in re.finditer(p, text) if check(m))


def test_fixed_forms_match_their_patterns():
    rng = random.Random(4)
    # Made-up numbers and addresses.
    parts = ["a", "1", "@", ".", "-", "+", " ", "(", "é", "4111 1111 1111 1111", "+1 (555) 010-0000", "10.0.0.255", "x@y.zz"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 14)))
        assert fixed_forms(text) == plain_search(text), text


def test_long_runs_stay_linear():
    # Made-up texts; the time limit is far above what one pass takes and far below what a quadratic one does.
    runs = ["a" * 300_000, "1" * 300_000, "@" * 300_000, "+1" * 100_000, "-" * 300_000 + " 1", "x@y.zz ab-1234 " * 20_000]
    begin = time.process_time()
    for run in runs:
        list(_mentions(run, fixed_forms(run)))
    assert time.process_time() - begin < 10


def test_addresses_with_many_leading_zeros():
    zeros = "0" * 5000
    assert fixed_forms(f"{zeros}1.2.3.4") == [(0, 1, 5007)]
    assert fixed_forms(f"1{zeros}.2.3.4") == []


def test_patterns_learned_from_seeds_find_other_identifiers(table, odd_texts):
    # Made-up personal data: the member numbers have no form of their own.
    rows = list(enumerate(odd_texts)) + [(100 + i, f"é please call member +1 (555) 010-{i:04d} today") for i in range(8)]
    rows += [(200, "please call member AB-77-1234 today"), (201, "the year 202455 ended")]
    got = {r.doc_id: r for r in find_personal_data(table(rows)).collect()}
    assert len(got) == len(rows)
    assert [tuple(s) for s in got[100].spans] == [(21, KINDS.index("phone"), 38)] == [tuple(s) for s in got[100].base]
    assert [tuple(s) for s in got[200].spans] == [(19, KINDS.index("other"), 29)] and got[200].base == []
    assert got[201].spans == []


def test_found_identifiers_lead_to_further_patterns(table):
    # Made-up personal data: badges are known only from members, and lockers only from badges.
    rows = [f"please call member +1 (555) 010-{i:04d} today" for i in range(12)]
    rows += [f"please call member AB-77-{i:04d} today" for i in range(4)]
    rows += [f"she wore badge AB-77-{i:04d} today" for i in range(4)] + [f"he wore badge CD-88-{i:04d} today" for i in range(2)]
    rows += [f"go to locker {name} today" for name in ("AB-77-0000", "AB-77-0001", "CD-88-0000", "CD-88-0001", "EF-99-0000")]
    rows += [f"in the room R-{i:05d} today" for i in range(9)] + [f"in the room AB-77-{i:04d} today" for i in range(4)]
    got = {rows[r.doc_id]: [tuple(s) for s in r.spans] for r in find_personal_data(table(list(enumerate(rows)))).collect()}
    for text, spans in got.items():
        assert len(spans) == (0 if "room" in text else 1), text
    assert got["go to locker EF-99-0000 today"] == [(13, KINDS.index("other"), 23)]


def test_empty_table(table):
    assert find_personal_data(table([])).collect() == []
