from __future__ import annotations

from pyspark.sql import functions as F

from immoflow.llm import quotes

# Made-up mail for these tests.
MAIL = [
    (1, "a", "Shall we meet?\nOn Monday."),
    (2, "a", "> Shall we meet?\n> On Monday.\n\nYes, Monday is fine."),
    (3, "a", "On 2 May someone wrote:\n>> shall we meet? on monday\n> Yes,   monday is fine\nGood."),
    (4, "a", "> Shall we meet?\n> On Monday.\nNo."),
    (5, "b", "> Shall we meet?\n> On Monday.\nOther list."),
    (6, "a", None), (7, "a", ""), (8, "a", ">\n> > \n>nothing known"), (9, None, "x > y"), (None, "a", "no number"),
    (10, "a", "Thanks"), (11, "a", "Thanks"), (12, "a", "> thanks!\nThanks"), (13, "a", ">Thanks\nbye"), (10, "a", "Thanks"),
]


def test_replies_are_linked_and_quotes_removed(spark):
    mail = spark.createDataFrame([(i, t, x, 0) for i, t, x in MAIL], "message_id long, list string, text string, depth int")
    got = {r.message_id: (r.conversation_id, r.parent_id, r.depth, r.text) for r in quotes.conversations(mail, thread="list").collect()}
    assert got == {
        1: (1, None, 0, "Shall we meet?\nOn Monday."), 2: (1, 1, 1, "Yes, Monday is fine."),
        3: (1, 2, 2, "On 2 May someone wrote:\nGood."), 4: (1, 1, 1, "No."), 5: (5, None, 0, "Other list."),
        6: (6, None, 0, ""), 7: (7, None, 0, ""), 8: (8, None, 0, ""), 9: (9, None, 0, "x > y"),
        10: (10, None, 0, "Thanks\nThanks"), 11: (11, None, 0, "Thanks"), 12: (11, 11, 1, "Thanks"), 13: (11, 12, 2, "bye"),
    }
    everywhere = {r.message_id: r.conversation_id for r in quotes.conversations(mail).collect()}
    assert everywhere[5] == 1
    assert quotes.conversations(mail.where(F.lit(False))).count() == 0


def test_trimmed_quotes_and_deeper_levels(spark):
    # Made-up mail for this test.
    long = "Hello,\n\nthe first paragraph has\ntwo lines.\n\nCan you bring the plans?\nAnd the keys?"
    mail = [
        (1, long), (2, "Hello,\nsomething else"),
        (3, "> the first paragraph\n> has two lines.\nI see."), (4, "> Hello,\n> [...]\n> Can you bring the plans?\nYes."),
        (5, "> And the keys?\nThose too."), (6, "😀"), (7, "> 😀\n> > Those too.\nGreat."), (8, "> words of nobody\n>> I see.\nSo do I."),
        (9, "> > Those too.\n> Great.\nDone."),
    ]
    got = {r.message_id: r.parent_id for r in quotes.conversations(spark.createDataFrame(mail, "message_id long, text string")).collect()}
    assert got == {1: None, 2: None, 3: 1, 4: 1, 5: 1, 6: None, 7: 5, 8: 3, 9: 7}


def test_long_chains(spark):
    chain = [(i, f"> message {i - 1}\nmessage {i}" if i else "message 0") for i in range(40)]
    got = quotes.conversations(spark.createDataFrame(chain, "message_id long, text string")).collect()
    assert {(r.conversation_id, r.message_id, r.depth) for r in got} == {(0, i, i) for i in range(40)}
