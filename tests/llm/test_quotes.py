"""Conversations found again from quotes; all messages are made up for the tests."""

from listing_lake.llm.quotes import link_conversations


def parents(spark, messages):
    linked = link_conversations(spark.createDataFrame(list(enumerate(messages)), "message_id long, text string"))
    return [r.parent_id for r in linked.orderBy("message_id").collect()]


def test_passages_that_many_messages_wrote(spark):
    assert parents(spark, [
        "Is the flat free?", "Thanks!\n> Is the flat free?", "Where is the garage?", "Thanks!\n> Where is the garage?",
        "Welcome.\n> Thanks!\n> > Where is the garage?", "Sure.\n> Thanks!\n> > Is the flat free?", "So?\n> Thanks!",
        "Hello\n\nThe roof leaks.", "Hello\n\nThe door is stuck.", "Oh.\n> Hello\n>\n> The door is stuck.",
        "Is the flat free?"]) == [None, 0, None, 2, 3, 1, None, None, None, 8, None]


def test_parts_of_passages(spark):
    assert parents(spark, [
        "The flat is on the second floor. It has a balcony.\nThe rent is due monthly. Pets are fine.",
        "The house has a garden. It has a balcony.", "How large?\n> It has a balcony.\n> The rent is due monthly.",
        "Cats too?\n> Pets are fine.\nAnd when?\n> The rent is due monthly.", "Roses?\n> The house has a\n> garden.",
        "Which?\n> It has a balcony."]) == [None, None, 0, 0, 1, None]
