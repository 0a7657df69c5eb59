"""Render conversations as one marked text each, with Spark expressions only.

A block holds what one side says in a row and looks like this::

    ### user: first message</more>second message</turn>

Adjacent turns of the same role share a block.  Marks inside messages are
escaped with a backslash, so they can neither end a turn nor start one, and
``read_turns`` gives back exactly the turns that went in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEAD, MORE, END = "### ", "</more>", "</turn>\n"


def escape(text: Column) -> Column:
    """The text with every mark in it broken up: backslashes doubled, ``##`` and ``</`` split by one."""
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    text = F.replace(text, F.lit("##"), F.lit("#\\#"))
    return F.replace(text, F.lit("</"), F.lit("<\\/"))


def unescape(text: Column) -> Column:
    """Undo ``escape``: every backslash stands for the character after it."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text", learn_from: str = "assistant") -> DataFrame:
    """Format every conversation of ``turns``, one row per turn, as one row.

    Returns the id column and ``segments``, an array of (text, loss) structs.
    Their texts in order are the formatted conversation (``formatted``), and
    ``loss`` marks what a model learns to write: the messages of the role
    ``learn_from``, without marks.

    Turns are put in order by turn number, null first; turns with equal
    numbers, repeated rows among them, all stay, ordered by role and text.  A
    null text or role counts as empty.  Rows with a null id form one
    conversation.  Other columns are ignored.  An empty table gives an empty
    result.
    """
    turn = F.struct(F.col(turn_col).alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"),
                    F.coalesce(text_col, F.lit("")).alias("text"))
    talks = turns.select(F.col(id_col), turn.alias("said")).groupBy(id_col).agg(F.sort_array(F.collect_list("said")).alias("said"))
    # Where a block starts: at the first turn and wherever the role changes.
    starts = F.filter(F.sequence(F.lit(1), F.size("said")), lambda i: (i == 1) | (
        F.element_at("said", i).role != F.element_at("said", F.greatest(i - 1, F.lit(1))).role))
    talks = talks.withColumn("starts", starts)
    blocks = F.transform("starts", lambda start, k: F.slice(
        "said", start, F.coalesce(F.get("starts", k + 1), F.size("said") + 1) - start))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def block(said: Column) -> Column:
        role = F.element_at(said, 1).role
        head = F.concat(F.lit(HEAD), F.url_encode(role), F.lit(": "))
        messages = F.flatten(F.transform(said, lambda one, i: F.array(
            segment(F.when(i == 0, head).otherwise(F.lit(MORE)), F.lit(False)), segment(escape(one.text), role == learn_from))))
        return F.concat(messages, F.array(segment(F.lit(END), F.lit(False))))

    return talks.select(id_col, F.flatten(F.transform(blocks, block)).alias("segments"))


def formatted(segments: Column) -> Column:
    """The whole formatted text."""
    return F.array_join(F.transform(segments, lambda s: s.text), "")


def learned(segments: Column) -> Column:
    """The messages under the loss mask as they were written, one after the other."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s.loss), lambda s: unescape(s.text)), "")


def read_turns(text: Column) -> Column:
    """The turns of a formatted text as an array of (role, text) structs."""
    blocks = F.filter(F.split(text, END), lambda b: b != "")

    def messages(block: Column) -> Column:
        head = F.substring_index(block, ": ", 1)
        role = F.url_decode(F.substr(head, F.lit(len(HEAD) + 1)))
        said = F.split(F.substr(block, F.length(head) + 3), MORE)
        return F.transform(said, lambda one: F.struct(role.alias("role"), unescape(one).alias("text")))

    return F.flatten(F.transform(blocks, messages))
