"""Conversations as training text: a declared template, a check of the turn order, and a loss mask.

Everything runs as Spark SQL expressions on one row per conversation.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """How turns are marked, which of them count for the loss, and which may follow which."""

    labels: dict[str, str] = field(default_factory=lambda: {"system": "System", "user": "User", "assistant": "Assistant"})
    opening: str = "### "
    naming: str = ": "
    closing: str = "</turn>\n"
    trained: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            "start": ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user",),
        }
    )
    final: tuple[str, ...] = ("assistant",)

    def controls(self) -> list[str]:
        """Strings that may not occur inside a text: the marks without white space around them."""
        return [self.opening.strip(), self.closing.strip()]


TEMPLATE = Template()


def escape(text: Column, controls: list[str]) -> Column:
    """Double every backslash, then put one after the first character of each control string; ``unescape`` undoes both.

    Control strings may overlap, as in a run of one character: each is broken at its own beginning.
    """
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for control in controls:
        text = F.regexp_replace(text, rf"\Q{control[0]}\E(?=\Q{control[1:]}\E)", r"$0\\")
    return text


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _literal_map(pairs: dict[str, str]) -> Column:
    return F.create_map(*(F.lit(x) for pair in pairs.items() for x in pair))


def format_conversations(turns: DataFrame, template: Template = TEMPLATE) -> DataFrame:
    """One row per ``conv_id``: the turns in order as marked text.

    ``turns`` has conv_id, turn, role and text. ``segments`` holds the pieces of the text with a
    ``loss`` flag each, ``formatted`` is all of them joined, and ``valid_order`` says whether the roles
    follow the template from start to a final state. Conversations out of order are formatted too.
    NULL texts and roles count as empty, and a role that the template does not declare is named by
    itself after a ``=``. Turns with one number, repeated rows included, all stay, ordered by role and
    text; a NULL number comes last. Rows with a NULL ``conv_id`` form one conversation. Other columns
    are not carried.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    ordered = F.array_sort(
        F.collect_list(F.struct(F.col("turn").isNull().alias("last"), "turn", role.alias("role"), text.alias("text")))
    )
    controls, labels = template.controls(), _literal_map(template.labels)
    moves = _literal_map({f"{state}>{role}": role for state, roles in template.follows.items() for role in roles})

    def segments(t: Column) -> Column:
        own = F.concat(F.lit("="), F.replace(escape(t["role"], controls), F.lit(template.naming), F.lit(":\\ ")))
        mark = F.concat(F.lit(template.opening), F.coalesce(labels[t["role"]], own), F.lit(template.naming))
        piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        return F.array(
            piece(mark, F.lit(False)),
            piece(escape(t["text"], controls), t["role"].isin(*template.trained)),
            piece(F.lit(template.closing), F.lit(False)),
        )

    state = F.aggregate(
        "turns", F.lit("start"), lambda s, t: F.coalesce(moves[F.concat(s, F.lit(">"), t["role"])], F.lit("out of order"))
    )
    return (
        turns.groupBy("conv_id")
        .agg(ordered.alias("turns"))
        .select("conv_id", state.isin(*template.final).alias("valid_order"), F.flatten(F.transform("turns", segments)).alias("segments"))
        .withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))
    )


def read_turns(formatted: Column, template: Template = TEMPLATE) -> Column:
    """The turns of a formatted conversation as an array of (role, text)."""
    roles = _literal_map({label: role for role, label in template.labels.items()})
    marked = F.split(formatted, rf"\Q{template.closing}\E", -1)

    def turn(part: Column) -> Column:
        pattern = rf"(?s)^\Q{template.opening}\E(.*?)\Q{template.naming}\E(.*)$"
        name = F.regexp_extract(part, pattern, 1)
        own = unescape(F.substr(name, F.lit(2)))
        return F.struct(
            F.coalesce(roles[name], own).alias("role"), unescape(F.regexp_extract(part, pattern, 2)).alias("text")
        )

    return F.transform(F.slice(marked, F.lit(1), F.size(marked) - 1), turn)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and describe what is read back from the output, one row for each."""
    formatted = format_conversations(turns)
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    trained = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: s["text"])
    return (
        formatted.withColumn("turns", read_turns(F.col("formatted")))
        .withColumn("trained", unescape(F.array_join(trained, "")))
        .select(
            "conv_id",
            F.size("turns").cast("long").alias("n_turns"),
            F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
            F.length("trained").cast("long").alias("loss_chars"),
            F.sha2("trained", 256).alias("loss_sha256"),
            F.length("formatted").cast("long").alias("formatted_chars"),
            "valid_order",
        )
    )
