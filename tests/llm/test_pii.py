import datetime as dt
import re

from pyspark.sql import functions as F

from folio.llm.pii import permute_number, permute_text, pseudonymise

# Numbers and addresses made up for the test.
ROWS = [
    "Call +1 (017) 555-7713 or jo.34@mail7.example.com now", "card 4539578763621486, 4539 5787 6362 1486!", "not a card 4539578763621487",
    "DE89370400440532013000 1234 and DE89 3704 0044 0532 0130 00", "ssn 123-45-6789 not 666-45-6789", "ip 64.147.79.24 not 300.1.1.1, v4.0.1",
    "born 1985-05-06, 06.05.1985, 12/25/1999, not 1985-02-30", "nothing here", "", None, "again +1 (017) 555-7713", "x" * 100_000 + " 1@a.de",
    "+1 (826) 555-4081 190.137.223.204 a", "+1 (706) 555-3138 4539578763621486 b", "+49 30 1234567 190.137.223.204 1985-05-06 c",
    "+49 30 1234567 1985-05-06 4539578763621486 (017) 555-7713 017-555-7713",
]


def luhn(number):
    digits = [int(c) for c in number if c.isdigit()][::-1]
    return (sum(digits[::2]) + sum(2 * d - 9 * (d > 4) for d in digits[1::2])) % 10 == 0


def test_values_change_within_their_formats(spark):
    rows = [(i, t, "x") for i, t in enumerate(ROWS)]
    docs = spark.createDataFrame([*rows, rows[0]], "doc_id long, text string, n_replaced string")
    got = {r.doc_id: r for r in pseudonymise(docs, "secret").collect()}
    assert [got[i].n_replaced for i in range(len(ROWS))] == [2, 2, 0, 2, 1, 1, 3, 0, 0, 0, 1, 1, 2, 2, 3, 5]
    for i, text in enumerate(ROWS):
        made = got[i].text
        if got[i].n_replaced == 0:
            assert made == text
        elif i not in (5, 12, 14):  # the parts of an address differ in length
            assert re.sub("[a-z]", "a", re.sub(r"\d", "9", made)) == re.sub("[a-z]", "a", re.sub(r"\d", "9", text))
    phone = re.search(r"\+1 \(\d+\) [\d-]+", got[0].text)[0]
    assert phone in got[10].text and "555-7713" not in phone
    cards = re.findall(r"\d[\d ]+\d", got[1].text)
    assert luhn(cards[0]) and cards[0] == cards[1].replace(" ", "") != "4539578763621486"
    account = re.search(r"DE\d+", got[3].text)[0]
    assert int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1
    iso, dotted, slashed = re.findall(r"[\d./-]{10}", got[6].text)[:3]
    assert dt.date.fromisoformat(iso).strftime("%d.%m.%Y") == dotted != "06.05.1985"
    assert re.fullmatch(r"\d\d/\d\d/\d{4}", slashed)
    assert all(0 <= int(p) < 256 for p in re.search(r"ip ([\d.]+)", got[5].text)[1].split("."))
    assert pseudonymise(docs, "other").filter("doc_id = 0").first().text != got[0].text


def test_values_end_where_the_next_text_begins(spark):
    # Account and telephone numbers made up for the test, or printed as examples of their format.
    accounts = ["ES91 2100 0418 4502 0005 1332", "AT61 1904 3002 3457 3201", "BE68 5390 0754 7034",
                "PL61 1090 1014 0000 0712 1981 2874", "SE45 5000 0000 0583 9825 7466", "DE89 3704 0044 0532 0130 00"]
    phones = ["+34 912 345 678", "+1 212 555 0100", "+44 (0)20 7946 0958"]
    values = [*accounts, *phones, "2024-05-01"]
    tails = ["", " BIC", " 12 euros", " IBAN 7"]
    rows = [(i, v + t) for i, v in enumerate(values) for t in (("", "T10:00", "T10:00:00Z") if v[0] == "2" else tails)]
    made = {}
    for before, (i, after) in zip(rows, pseudonymise(spark.createDataFrame(rows, "i int, text string").coalesce(1), "k").select("i", "text").collect()):
        value, tail = values[i], before[1][len(values[i]):]
        assert after.endswith(tail) and after[:len(value)] != value, before
        assert made.setdefault(i, after[:len(value)]) == after[:len(value)], before


def test_permutations_hit_every_value_once(spark):
    numbers = spark.range(1200)
    made = numbers.select(permute_number(F.col("id"), 30, 40, "k", "n")).collect()
    assert sorted(r[0] for r in made) == list(range(1200))
    texts = numbers.limit(1000).select(permute_text(F.lpad(F.col("id").cast("string"), 3, "0"), "k", "t")).collect()
    assert sorted(int(r[0]) for r in texts) == list(range(1000))


def test_runs_without_python(spark):
    docs = spark.createDataFrame([("1@a.de",)], "text string")
    plan = pseudonymise(docs, "k")._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
    assert pseudonymise(docs.limit(0), "k").count() == 0


def test_a_telephone_number_keeps_its_link_in_every_spelling(spark):
    # Telephone numbers made up for the test, or reserved for examples.
    spellings = [
        ["+1 212 555 0100", "+1-212-555-0100", "+12125550100", "+1 (212) 555-0100", "(212) 555-0100", "212-555-0100", "212.555.0100"],
        ["+44 20 7946 0958", "+442079460958", "+44 (0)20 7946 0958", "+44-20-7946-0958"],
        ["+353 1 234 5678", "+35312345678"],
    ]
    rows = [(i, n) for i, same in enumerate(spellings) for n in same]
    made = pseudonymise(spark.createDataFrame(rows, "i int, text string").coalesce(1), "k").select("i", "text").collect()
    codes, subscribers = ("1", "44", "353"), {}
    for (i, before), (_, after) in zip(rows, made):
        assert re.sub(r"\d", "9", after) == re.sub(r"\d", "9", before) and after != before
        head = re.match(rf"\+{codes[i]}(?: \(0\))?", before)
        head = head[0] if head else ""
        assert after.startswith(head)
        subscribers.setdefault(i, set()).add(re.sub(r"\D", "", after[len(head):]))
    assert all(len(s) == 1 for s in subscribers.values()), subscribers
