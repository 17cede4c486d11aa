import hashlib
import random
import re

from pyspark.sql import functions as F

from concierge.llm.personal_data import find_personal_data, personal_data_report, redacted

# All addresses and numbers here are made up for the tests.
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(int(d) if i % 2 == 0 else (2 * int(d) - 1) % 9 + 1 if d != "0" else 0 for i, d in enumerate(digits[::-1])) % 10 == 0


def valid(kind, value):
    digits = re.sub("[^0-9]", "", value)
    return {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in value.split(".")),
            "card": 16 <= len(digits) <= 19 and luhn(digits), "phone": 8 <= len(digits) <= 15}[kind]


def brute_force(text):
    return [(k, m.start(), m.end()) for k, p in PATTERNS.items() for m in re.finditer(p, text or "") if valid(k, m[0])]


def test_fixed_spans_equal_brute_force(make_docs):
    rng = random.Random(1)
    parts = ["a.b@c.de", "x@y", "@", "1.2.3.4", "1.2.3.4.5.6.7.8", "300.1.1.1", "4556737586899855", "4556 7375-8689 9855", "4556737586899856",
             "+1 (555) 010-9999", "+44.20", "+", "é", "中 ", "😀", " ", " ", "-", ".", "_", "12", "007", "\n", "%a@b-c.d_e@f.g"]
    texts = [None, "", "a" * 50_000, "1" * 5_000, "a@b.c " * 500] + ["".join(rng.choice(parts) for _ in range(rng.randrange(25))) for _ in range(500)]
    rows = {r["doc_id"]: r for r in personal_data_report(make_docs(texts)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        want = brute_force(text)
        joined = ",".join(f"{k}:{a}:{b}" for k, a, b in want)
        assert rows[i]["spans"].startswith(joined), text
        assert rows[i]["base_sha256"] == hashlib.sha256(joined.encode()).hexdigest()
        assert [rows[i][f"n_{k}"] for k in PATTERNS] == [sum(k == x[0] for x in want) for k in PATTERNS]
    assert personal_data_report(make_docs([])).count() == 0


def test_votes_add_likely_spans_only(make_docs):
    texts = [f"Please call my phone 202-555-{i:04d} or write to joe{i}@mail.example.com" for i in range(60)]
    texts += [f"see part 123-45-{i:04d} of the order" for i in range(60)]
    docs = make_docs(texts)
    found = find_personal_data(docs)
    rows = {r["doc_id"]: r for r in docs.join(found, "doc_id").select("doc_id", "spans", redacted(F.col("text"), F.col("spans")).alias("clean")).collect()}
    assert all(rows[i]["clean"] == "Please call my phone [LOCAL_PHONE] or write to [EMAIL]" for i in range(60))
    assert all(rows[i]["clean"] == texts[i] for i in range(60, 120))


def test_context_outvotes_shape(make_docs):
    """Made-up numbers of the same shapes, personal in some sentences only."""
    rng = random.Random(8)
    local = lambda: f"{rng.randrange(201, 989)}-{rng.choice([n for n in range(201, 989) if n != 555])}-{rng.randrange(10_000):04d}"
    national = lambda: f"{rng.randrange(100, 600)}-{rng.randrange(10, 99)}-{rng.randrange(1000, 9999)}"
    yes = [
        lambda: f"My social security number is {national()}, keep it safe", lambda: f"The SSN of the applicant: {national()}",
        lambda: f"Call Mary at {local()} after six", lambda: f"You can reach me under {local()} today", lambda: f"Fax: {local()}",
    ]
    no = [
        lambda: f"The meeting room on floor two has code {local()} now", lambda: f"Your tracking reference is {local()}",
        lambda: f"Replace part {national()} of the engine", lambda: f"See invoice {national()} from May",
    ]
    texts = [rng.choice(yes)() for _ in range(150)] + [rng.choice(no)() for _ in range(150)]
    found = {r["doc_id"] for r in find_personal_data(make_docs(texts)).filter("size(spans) > 0").select("doc_id").collect()}
    right = len([i for i in found if i < 150])
    assert right >= 0.95 * 150 and right >= 0.95 * len(found)


def test_single_kind_of_text(make_docs):
    """Also where all numbers of a corpus are of one sort."""
    ids = [f"My social security number is 123-45-{i:04d}" for i in range(1, 61)]
    codes = [f"The meeting room has code 212-486-{i:04d}" for i in range(60)]
    count = lambda texts: find_personal_data(make_docs(texts)).filter("size(spans) > 0").count()
    assert (count(ids), count(codes)) == (60, 0)


def test_dotted_phone_numbers_in_texts_without_hyphens(make_docs):
    numbers = ["212.555.0134", "(212) 555.0134"]
    docs = make_docs([f"Please call my phone {n} today" for n in numbers])
    found = docs.join(find_personal_data(docs), "doc_id").select(redacted(F.col("text"), F.col("spans")).alias("clean")).collect()
    assert [r["clean"] for r in found] == ["Please call my phone [LOCAL_PHONE] today"] * 2


def test_no_python_in_the_plan(make_docs):
    plan = personal_data_report(make_docs(["a"]))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
