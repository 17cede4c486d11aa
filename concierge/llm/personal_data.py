"""Personal data in texts, by weak supervision.

Fixed patterns find e-mail and IP addresses, payment cards and international
phone numbers; those always count. Looser patterns propose further spans. On
each proposal, labelers vote: its own shape, word lists, and the words around
it. Expectation-maximisation over the counts of vote combinations estimates how
reliable each labeler is. The resulting probabilities train a classifier over
features of the span, which decides what is added. Everything that touches rows
is a built-in column function; the driver sees only tables of bounded size, one
row per vote combination or feature value.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from concierge.llm.tables import written

# The first alternatives keep a search from starting again inside a run of
# characters in which it has already failed; they change no match.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){15,18}+(?![\x20-]?[0-9])"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"

HIDDEN_EMAIL = r"[A-Za-z0-9._%+-]++ ?[\[(]at[\])] ?[A-Za-z0-9-]++(?: ?[\[(.]dot[\])] ?[A-Za-z0-9-]++|\.[A-Za-z0-9-]++)+"
LOCAL_PHONE = r"(?<![0-9+.-])(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}(?![0-9-])"
NATIONAL_ID = r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"

# Words that often stand before personal data, and before other numbers.
PERSONAL_WORDS = (
    r"(?i)\b(phone|tel|telephone|telefon|téléphone|teléfono|call|cell|mobile|fax|sms|text me|mail|email|e-mail|contact|reach|"
    r"ssn|social security|tax id|national id|taxpayer|dial)\b"
)
OTHER_WORDS = (
    r"(?i)\b(page|version|isbn|part|order|invoice|item|serial|model|section|chapter|total|room|code|reference|ref|ticket|"
    r"flight|gate|sku|product|tracking|case|build|batch|lot|locker)\b"
)
# Gazetteers: endings of Internet domains, and forms of address and common given names.
DOMAINS = r"(?i)\.(com|org|net|edu|gov|mil|int|info|biz|name|[a-z]{2})$"
NAMES = (
    r"\b(Mr|Mrs|Ms|Dr|Herr|Frau|Señor|Señora|Madame|Monsieur|James|Mary|John|Patricia|Robert|Jennifer|Michael|Linda|David|"
    r"Elizabeth|William|Barbara|Richard|Susan|Joseph|Jessica|Thomas|Sarah|Charles|Karen|Daniel|Lisa|Maria|Anna|Peter|"
    r"Hans|José|Juan|Carmen|Pierre|Marie|Jean|Sophie|Laura|Paul|Mark|Emma|Olivia|Noah|Liam)\b"
)
# Local numbers begin with 2 to 9 in both parts; parts of national ids are never all zeros.
VALID_LOCAL = r"^\(?[2-9][0-9]{2}\)?[ .-]*[2-9]"
VALID_NATIONAL = r"^(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)"
CONTEXT = 40
#: Each labeler's votes (1 personal, 0 not), with how many of the other and of the
#: personal spans are expected to get them before any text is seen.
LABELERS = {
    "shape": {1: (0.5, 0.9), 0: (0.5, 0.1)},
    "gazetteer": {1: (0.1, 0.4)},
    "personal context": {1: (0.05, 0.6)},
    "other context": {0: (0.6, 0.05)},
}
#: Spans that such an expectation weighs as much as.
EXPECTED_FROM = 200


def _spans(text: Column, kind: str, pattern: str, hint: str, valid: Callable[[Column], Column] | None = None) -> Column:
    """All matches as kind, start, end (code points) and value. ``hint`` is a
    string that every match contains, or empty."""
    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<kind:string,start:int,end:int,value:string>>").alias("out"))
    parts = F.zip_with(
        F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")),
    )

    def add(done: Column, part: Column) -> Column:
        start = (done["at"] + F.length(part["gap"])).alias("start")
        end = done["at"] + F.length(part["gap"]) + F.length(part["value"])
        span = F.struct(F.lit(kind).alias("kind"), start, end.alias("end"), part["value"].alias("value"))
        return F.struct(F.coalesce(end, F.lit(0)).alias("at"),
                        F.when(part["value"].isNull(), done["out"]).otherwise(F.concat(done["out"], F.array(span))).alias("out"))

    found = F.aggregate(parts, empty, add, lambda done: done["out"])
    if valid:
        found = F.filter(found, lambda s: valid(s["value"]))
    maybe = F.contains(text, F.lit(hint)) if hint else F.lit(True)
    return F.when(maybe & F.regexp_like(text, F.lit(pattern)), found).otherwise(empty["out"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    digits = F.reverse(_digits(value))

    def weighed(i: Column) -> Column:
        d = F.substring(digits, i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return F.when(d > 9, d - 9).otherwise(d)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda total, i: total + weighed(i)) % 10 == 0


def _octets(value: Column) -> Column:
    number = lambda part: F.regexp_replace(part, "^0+", "")
    return F.forall(F.split(value, r"\."), lambda p: (F.length(number(p)) < 3) | ((F.length(number(p)) == 3) & (number(p) <= "255")))


def base_spans(text: Column) -> Column:
    return F.concat(
        _spans(text, "email", EMAIL, "@"),
        _spans(text, "ip", IP, ".", _octets),
        _spans(text, "card", CARD, "", _luhn),
        _spans(text, "phone", PHONE, "+", lambda v: F.length(_digits(v)).between(8, 15)),
    )


def _proposals(text: Column) -> Column:
    return F.concat(
        _spans(text, "hidden_email", HIDDEN_EMAIL, "at"), _spans(text, "local_phone", LOCAL_PHONE, ""),
        _spans(text, "national_id", NATIONAL_ID, "-"),
    )


def _judged(text: Column) -> Callable[[Column], Column]:
    """A span with the votes (1 personal, 0 not, -1 none) of ``LABELERS`` and
    the features that the classifier sees."""

    def judge(s: Column) -> Column:
        before = F.substring(text, F.greatest(s["start"] - CONTEXT, F.lit(0)) + 1, F.least(s["start"], F.lit(CONTEXT)))
        says = lambda words: F.regexp_like(before, F.lit(words))
        shape = (
            F.when(s["kind"] == "local_phone", F.regexp_like(s["value"], F.lit(VALID_LOCAL)))
            .when(s["kind"] == "national_id", F.regexp_like(s["value"], F.lit(VALID_NATIONAL))).otherwise(True)
        )
        votes = [
            shape.cast("int"),
            F.when(F.regexp_like(s["value"], F.lit(DOMAINS)) | says(NAMES), 1).otherwise(-1),
            F.when(says(PERSONAL_WORDS), 1).otherwise(-1),
            F.when(says(OTHER_WORDS), 0).otherwise(-1),
        ]
        features = [
            s["kind"], F.least(F.length(_digits(s["value"])), F.lit(20)).cast("string"),
            F.when(says(PERSONAL_WORDS), "personal").when(says(OTHER_WORDS), "other").otherwise("none"),
        ]
        return F.struct(*(s[c].alias(c) for c in ("kind", "start", "end")), F.array(*votes).alias("votes"), F.array(*features).alias("features"))

    return judge


def estimate_votes(counts: dict[tuple[int, ...], int], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """Expectation-maximisation: the probability that a span with these votes
    is personal, with a rate per labeler, vote and class. Rates start from what is
    expected of each labeler and follow the counts as those grow."""
    expected = list(LABELERS.values())
    belief = dict.fromkeys(counts, 0.5)
    seen = 0.0  # the first round goes by expectation alone
    for _ in range(rounds):
        sides = [{v: n * (belief[v] if c else 1 - belief[v]) * seen for v, n in counts.items()} for c in (0, 1)]
        mass = [sum(side.values()) for side in sides]

        def rate(c: int, i: int, vote: int) -> float:
            cast = sum(n for v, n in sides[c].items() if v[i] == vote)
            return (EXPECTED_FROM * expected[i][vote][c] + cast) / (EXPECTED_FROM + mass[c])

        prior = math.log((EXPECTED_FROM + mass[1]) / (EXPECTED_FROM + mass[0]))
        odds = {
            v: prior + sum(math.log(rate(1, i, x) / rate(0, i, x)) for i, x in enumerate(v) if x >= 0) for v in counts
        }
        belief = {v: 1 / (1 + math.exp(-max(-30.0, min(30.0, o)))) for v, o in odds.items()}
        seen = 1.0
    return belief


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` of every document: an array of kind, start, end
    (code points, end exclusive), fixed kinds first, then the added ones.

    ``docs`` needs doc_id, of any type, and text; other columns are ignored. A
    null or empty text has no spans; repeated rows have the same ones; an empty
    table gives no rows."""
    text = F.col("text")
    found = (
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .withColumn("base", base_spans(text)).withColumn("proposed", _proposals(text))
        .select("doc_id", F.transform("base", _judged(text)).alias("base"), F.transform("proposed", _judged(text)).alias("proposed"))
    )
    found = written(found, "personal-data")
    every = found.select(F.explode(F.concat("base", "proposed")).alias("s")).select("s.votes", "s.features")
    belief = estimate_votes({tuple(r["votes"]): r["count"] for r in every.groupBy("votes").count().collect()})

    # Naive Bayes over span features, each span counting as far as it is believed.
    probability = F.lit(0.5)
    for votes, p in belief.items():
        probability = F.when(F.col("votes") == F.array(*map(F.lit, votes)), p).otherwise(probability)
    weighed = every.withColumn("p", probability)
    rows = weighed.select("p", F.posexplode("features")).groupBy("pos", "col").agg(F.sum("p").alias("yes"), F.count("*").alias("n")).collect()
    yes = sum(r["yes"] for r in rows if r["pos"] == 0)
    no = sum(r["n"] for r in rows if r["pos"] == 0) - yes
    weights = {(r["pos"], r["col"]): math.log((r["yes"] + 1) / (yes + 2) * (no + 2) / (r["n"] - r["yes"] + 1)) for r in rows}

    def personal(s: Column) -> Column:
        score = F.lit(math.log((yes + 1) / (no + 1)))
        for (place, value), weight in weights.items():
            score = score + F.when(s["features"][place] == value, weight).otherwise(0.0)
        return score > 0

    plain = lambda spans: F.transform(spans, lambda s: F.struct(*(s[c].alias(c) for c in ("kind", "start", "end"))))
    apart = lambda s: ~F.exists("base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
    return found.select("doc_id", F.concat(plain("base"), plain(F.filter("proposed", lambda s: personal(s) & apart(s)))).alias("spans"))


def spans_text(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Counts per fixed kind, a digest of the fixed spans, and all spans."""
    fixed = ("email", "ip", "card", "phone")
    of = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return find_personal_data(docs).select(
        "doc_id", *map(of, fixed),
        F.sha2(spans_text(F.filter("spans", lambda s: s["kind"].isin(*fixed))), 256).alias("base_sha256"),
        spans_text(F.col("spans")).alias("spans"),
    )


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in brackets."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(done: Column, s: Column) -> Column:
        between = F.substring(text, done["at"] + 1, F.greatest(s["start"] - done["at"], F.lit(0)))
        return F.struct(F.greatest(s["end"], done["at"]).alias("at"), F.concat(done["out"], between, F.lit("["), F.upper(s["kind"]), F.lit("]")).alias("out"))

    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(*(s[c].alias(c) for c in ("start", "end", "kind")))))
    joined = F.aggregate(ordered, start, step, lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, joined).otherwise(text)
