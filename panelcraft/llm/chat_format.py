"""Formats conversations of typed content parts as training text with a loss mask.

Every turn becomes ``<|turn|>role<|says|>content<|end|>``.  Text parts are written as they
are, with control strings escaped.  An image, audio or document part becomes a
placeholder, ``<|image:0|>`` for a conversation's first attachment, and is recorded with the
number of tokens that it will expand to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"
#: Strings that some chat template reads as control marks, after their first character.
CONTROL = r"\||/?s>|/?INST\]|</?SYS>>"
#: Tokens that stand for one attachment of each kind, unless the part names its own number.
EXPANDED = {"image": 576, "audio": 750, "document": 1024}
PARTS = "array<struct<type:string,text:string,ref:string,tokens:int>>"


def escape(text: Column) -> Column:
    """Put a backslash after the first character of every control string.

    Control strings that already have backslashes there get one more, so that
    ``unescape`` gives back exactly what stood before.
    """
    return F.regexp_replace(text, rf"([<\[])(\\*)(?={CONTROL})", r"$1\\$2")


def unescape(text: Column) -> Column:
    """Take away the backslash that ``escape`` put in."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*)(?={CONTROL})", "$1$2")


def text_part(text: Column | str) -> Column:
    """A turn's plain text as a list of one typed part; null counts as empty."""
    part = F.struct(F.lit("text").alias("type"), F.coalesce(text, F.lit("")).alias("text"), F.lit(None).cast("string").alias("ref"), F.lit(None).cast("int").alias("tokens"))
    return F.array(part).cast(PARTS)


def format_conversations(turns: DataFrame, loss_role: str = "assistant") -> DataFrame:
    """One formatted text for each conversation.

    ``turns`` has conv_id, turn, role and ``parts``, a list of typed parts in the form
    ``PARTS`` (see ``text_part``).  Turns are put in order of ``turn``, null first; equal ones go by
    role and content, and repeated rows stay.  A null role or text counts as empty; a null or
    empty list of parts gives an empty turn.  An unknown kind of part is an attachment of that
    kind that expands to no tokens.

    Returns conv_id, ``formatted``, ``loss_spans`` (turn, start and length in characters from the turn's
    mark, for the text of each ``loss_role`` turn), ``attachments`` (placeholder number, kind, reference,
    tokens) in order of appearance, and ``n_attachment_tokens``.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("parts", F.array().cast(PARTS)).alias("parts"))
    talks = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    is_text = lambda p: F.coalesce(p["type"], F.lit("text")) == "text"
    kinds = F.create_map(*[F.lit(x) for pair in EXPANDED.items() for x in pair])
    tokens = lambda p: F.coalesce(p["tokens"], F.element_at(kinds, p["type"]), F.lit(0))
    found = F.filter(F.flatten(F.transform("turns", lambda t: t["parts"])), lambda p: ~is_text(p))
    before = lambda i: F.size(F.filter(F.flatten(F.transform(F.slice("turns", 1, i), lambda t: t["parts"])), lambda p: ~is_text(p)))

    def visit(parts: Column, offset: Column) -> Column:
        """The parts of a turn flattened into one text; ``offset`` numbers its first attachment."""
        start = F.struct(F.lit("").alias("text"), offset.alias("n"))
        step = lambda done, p: F.when(
            is_text(p), F.struct(F.concat(done["text"], escape(F.coalesce(p["text"], F.lit("")))).alias("text"), done["n"].alias("n"))
        ).otherwise(F.struct(F.concat(done["text"], F.lit("<|"), escape(p["type"]), F.lit(":"), done["n"].cast("string"), F.lit("|>")).alias("text"), (done["n"] + 1).alias("n")))
        return F.aggregate(parts, start, step, lambda done: done["text"])

    plain = F.size("attachments") == 0
    content = F.transform(
        "turns",
        lambda t, i: F.struct(
            F.concat(F.lit(TURN), escape(t["role"]), F.lit(SAYS)).alias("head"),
            visit(t["parts"], F.when(plain, 0).otherwise(before(i))).alias("body"),
            (t["role"] == loss_role).alias("loss"),
        ),
    )
    spans = F.transform("said", lambda t, i: F.struct(i.alias("turn"), F.length(t["head"]).alias("start"), F.length(t["body"]).alias("length"), t["loss"].alias("loss")))
    return (
        talks.withColumn("attachments", F.transform(found, lambda p, i: F.struct(i.alias("number"), p["type"].alias("type"), p["ref"].alias("ref"), tokens(p).alias("tokens"))))
        .withColumn("said", content)
        .select(
            "conv_id",
            F.array_join(F.transform("said", lambda t: F.concat(t["head"], t["body"], F.lit(END))), "").alias("formatted"),
            F.transform(F.filter(spans, lambda s: s["loss"]), lambda s: s.dropFields("loss")).alias("loss_spans"),
            "attachments",
            F.aggregate("attachments", F.lit(0).cast("long"), lambda n, a: n + a["tokens"]).alias("n_attachment_tokens"),
        )
    )


def read_back(formatted: DataFrame) -> DataFrame:
    """The turns that formatted conversations hold, and the text under the loss mask.

    Adds ``turns`` (role, text) and ``loss_text`` to conv_id and ``formatted``.  Both come from the
    formatted text alone and the mask's spans.  Placeholders stay in the text.
    """
    blocks = F.filter(F.split("formatted", r"<\|end\|>", -1), lambda b: b != "")
    fields = lambda b: F.split(F.substr(b, F.lit(len(TURN) + 1)), r"<\|says\|>", 2)
    turn = lambda f: F.struct(unescape(f[0]).alias("role"), unescape(f[1]).alias("text"))
    under = lambda s: unescape(F.substr(F.get("blocks", s["turn"]), s["start"] + 1, s["length"]))
    return (
        formatted.withColumn("blocks", blocks)
        .withColumn("turns", F.transform(F.transform("blocks", fields), turn))
        .withColumn("loss_text", F.array_join(F.transform("loss_spans", under), ""))
        .select("conv_id", "formatted", "turns", "loss_text")
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Formats plain-text conversations and describes what can be read back from the result.

    ``conversations`` has conv_id, turn, role and text.  Returns the number of turns, a digest of all
    roles and texts, length and digest of the text under the loss mask, and the formatted length.
    """
    turns = conversations.select("conv_id", "turn", "role", text_part("text").alias("parts"))
    back = read_back(format_conversations(turns))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
