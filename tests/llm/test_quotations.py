import random

from concierge.llm.quotations import build_conversations

# These messages are made up for the tests.
MESSAGES = [
    (1, "Shall we meet on Friday to plan the trip?"),
    (2, "On Monday, Ann wrote:\n> Shall we  meet on FRIDAY to plan the trip?\nFriday is fine."),
    (3, "> > Shall we meet on Friday to plan the trip?\n> Friday is fine.\n\nGreat, see you at nine then."),
    (4, ">> Friday is fine.\n> a message that was never kept\nI will be late."),
    (5, "First question of a long message?\nSecond question of the same long message?"),
    (6, "> Second question of the same long message?\nYes."),
    (7, None),
    (8, ""),
    (9, "> nothing known\nHello"),
    (10, "> Friday is fine."),
    (11, "> Friday is fine."),
]


def test_replies_follow_what_they_quote(spark):
    table = spark.createDataFrame([(i, t, "x", None) for i, t in MESSAGES] + [(None, "> Friday is fine.\nme", "x", None)],
                                  "message_id long, text string, level string, root string")
    rows = {r["message_id"]: tuple(r)[1:] for r in build_conversations(table).collect()}
    assert rows == {
        1: (1, None, 0, MESSAGES[0][1]), 2: (1, 1, 1, "Friday is fine."), 3: (1, 2, 2, "\nGreat, see you at nine then."),
        4: (1, 2, 2, "I will be late."), 5: (5, None, 0, MESSAGES[4][1]), 6: (5, 5, 1, "Yes."), 7: (7, None, 0, ""),
        8: (8, None, 0, ""), 9: (9, None, 0, "Hello"), 10: (1, 2, 2, ""), 11: (1, 2, 2, ""), None: (None, None, 0, "me"),
    }
    assert build_conversations(table.limit(0)).count() == 0


def test_long_chains_and_one_message_with_many_replies(spark):
    chain = [(0, "message number zero, which begins it all")]
    for i in range(1, 40):
        chain.append((i, f"> {chain[-1][1].splitlines()[-1]}\nmessage number {i} in the long chain"))
    chain += [(100 + i, f"> {chain[0][1]}\nanswer {i}") for i in range(200)]
    rows = build_conversations(spark.createDataFrame(chain, "message_id long, text string")).collect()
    assert {r["conversation_id"] for r in rows} == {0}
    assert all(r["depth"] == (r["message_id"] if r["message_id"] < 100 else 1) for r in rows)
    plan = build_conversations(spark.createDataFrame(chain, "message_id long, text string"))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_copies_of_a_text_are_told_apart(spark):
    # Made up for the test: two conversations with the same greeting and the same short answer.
    rows = [
        (1, "Good morning, I have a question."), (2, "> Good morning, I have a question.\nWhich one?"), (3, "> Which one?\nWhere is the pool?"),
        (11, "Good morning, I have a question."), (12, "> Good morning, I have a question.\nGo ahead."), (13, "> Go ahead.\nWhen is breakfast?"),
        (14, "> Where is the pool?\nLet me ask."), (15, "> When is breakfast?\nLet me ask."),
        (16, "> > Where is the pool?\n> Let me ask.\nThank you."), (17, "> Let me ask.\nNo hurry."),
    ]
    found = build_conversations(spark.createDataFrame(rows, "message_id long, text string")).collect()
    assert {r["message_id"]: (r["conversation_id"], r["reply_to"]) for r in found} == {
        1: (1, None), 2: (1, 1), 3: (1, 2), 11: (11, None), 12: (11, 11), 13: (11, 12),
        14: (1, 3), 15: (11, 13), 16: (1, 14), 17: (11, 15),
    }


def test_a_common_passage_over_many_ranges(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        # Every tenth message writes the same text; the others quote it.
        rows = [(i, "The same greeting for everyone" if i % 10 == 0 else f"> The same greeting for everyone\nanswer {i}") for i in range(2000)]
        found = build_conversations(spark.createDataFrame(rows, "message_id long, text string")).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert all(r["conversation_id"] == r["message_id"] // 10 * 10 for r in found)


def test_short_lines_link_where_nothing_longer_does(spark):
    # Made up for the test: replies that quote one short line of a longer message.
    rows = [
        (1, "Hello all\nIs the pool open?\nAnd when does breakfast begin on Sundays?"), (2, "The gym is closed\nThank you"),
        (3, "> Is the pool open?\nYes, until ten."), (4, "> Thank you\n> And when does breakfast begin on Sundays?\nAt seven."),
        (5, "> Thank you\nYou are welcome."), (6, "x" * 300_000), (7, "> " + "x" * 300_000 + "\nLong indeed."),
    ]
    found = build_conversations(spark.createDataFrame(rows, "message_id long, text string")).collect()
    assert {r["message_id"]: r["reply_to"] for r in found} == {1: None, 2: None, 3: 1, 4: 1, 5: 2, 6: None, 7: 6}


def test_random_replies_equal_a_plain_walk(spark):
    """Every message is different and quotes one earlier one, or none."""
    draw, said, parent = random.Random(11), {}, {}
    for i in range(400):
        parent[i] = draw.choice([None, *range(max(0, i - 8), i)]) if i else None
        said[i] = f"remark number {i} about {draw.random()}"
    rows = [(i, said[i] if parent[i] is None else f"> {said[parent[i]]}\n{said[i]}") for i in said]
    want = {}
    for i in said:
        above = want.get(parent[i])
        want[i] = (above[0], parent[i], above[2] + 1) if above else (i, None, 0)
    found = build_conversations(spark.createDataFrame(rows, "message_id long, text string")).collect()
    assert {r["message_id"]: (r["conversation_id"], r["reply_to"], r["depth"]) for r in found} == want
