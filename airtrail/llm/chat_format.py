"""Chat formatting: conversations of typed content parts as training text.

A turn is a role and a list of parts: text, image, audio or document. A visitor with one
method per kind turns each part into text; attachments become placeholders in their place
and are listed with their reference and the number of tokens they expand to. Control
strings inside texts are escaped reversibly, so no text can open or close a turn, and only
what assistants wrote is marked for the training loss.

Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
PART = "struct<kind: string, text: string, reference: string, width: int, height: int, seconds: double, pages: int>"


def escape(text: Column) -> Column:
    """Put a backslash into every '<|', after any that are there; unescape takes one out again."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def escape_role(role: Column) -> Column:
    """Roles stand on a line of their own, so line ends and backslashes are escaped too."""
    return escape(F.replace(F.replace(role, F.lit("\\"), F.lit("\\b")), F.lit("\n"), F.lit("\\n")))


def unescape_role(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("\\n"), F.lit("\n")), F.lit("\\b"), F.lit("\\"))


class PartVisitor:
    """Placeholders and expanded token counts per kind of part; override a method to change one."""
    patch_pixels = 28
    tokens_per_second = 25
    tokens_per_page = 256

    def text(self, part: Column) -> tuple[Column, Column]:
        return escape(F.coalesce(part["text"], F.lit(""))), F.lit(0)

    def image(self, part: Column) -> tuple[Column, Column]:
        return F.lit("<|image|>"), F.ceil(part["width"] / self.patch_pixels) * F.ceil(part["height"] / self.patch_pixels)

    def audio(self, part: Column) -> tuple[Column, Column]:
        return F.lit("<|audio|>"), F.ceil(part["seconds"] * self.tokens_per_second)

    def document(self, part: Column) -> tuple[Column, Column]:
        return F.lit("<|document|>"), part["pages"] * self.tokens_per_page

    def visit(self, part: Column) -> Column:
        """The part as (body, kind, reference, tokens); unknown kinds are kept as text."""
        body, tokens = self.text(part)
        for kind in ("image", "audio", "document"):
            shown, count = getattr(self, kind)(part)
            chosen = part["kind"] == kind
            body, tokens = F.when(chosen, shown).otherwise(body), F.when(chosen, count).otherwise(tokens)
        attached = F.coalesce(part["kind"].isin("image", "audio", "document"), F.lit(False))
        return F.struct(body.alias("body"), F.when(attached, part["kind"]).alias("kind"),
                        part["reference"].alias("reference"), F.coalesce(tokens, F.lit(0)).cast("bigint").alias("tokens"))


def text_part(text: Column) -> Column:
    """A single text part, for turns that have no attachments."""
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), *[
        F.lit(None).cast(kind).alias(name) for name, kind in
        (("reference", "string"), ("width", "int"), ("height", "int"), ("seconds", "double"), ("pages", "int"))]).cast(PART))


def format_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         parts_col: str = "parts", trained_role: str = "assistant", visitor: PartVisitor | None = None) -> DataFrame:
    """One row per conversation: id, segments, formatted and attachments.

    segments are consecutive pieces (body, loss) of the formatted text; loss marks what the
    trained role wrote, without its header and end mark. formatted is all of them joined.
    attachments lists (turn, kind, reference, tokens) in order of appearance. Null roles and
    texts are empty, null parts and lists are skipped, turns with equal numbers are ordered
    by role and content, and repeated rows are repeated turns. Turns with a null id form one
    conversation. Other columns are ignored.
    """
    visitor = visitor or PartVisitor()
    parts = F.coalesce(F.filter(parts_col, lambda p: p.isNotNull()), F.array().cast(f"array<{PART}>"))
    role = F.coalesce(F.col(role_col), F.lit(""))
    shown = turns.select(F.col(id_col), F.col(turn_col).alias("turn"), role.alias("role"), F.transform(parts, visitor.visit).alias("parts"))
    ordered = shown.groupBy(id_col).agg(F.array_sort(F.collect_list(F.struct("turn", "role", "parts"))).alias("turns"))

    def segments(turn: Column) -> Column:
        loss = turn["role"] == trained_role
        return F.array(F.struct(F.concat(F.lit(START), escape_role(turn["role"]), F.lit("\n")).alias("body"), F.lit(False).alias("loss")),
                       F.struct(F.array_join(turn["parts"]["body"], "").alias("body"), loss.alias("loss")),
                       F.struct(F.lit(END).alias("body"), F.lit(False).alias("loss")))

    attachments = F.flatten(F.transform("turns", lambda t: F.transform(
        F.filter(t["parts"], lambda p: p["kind"].isNotNull()),
        lambda p: F.struct(t["turn"].alias("turn"), p["kind"].alias("kind"), p["reference"].alias("reference"), p["tokens"].alias("tokens")))))
    return (ordered.select(id_col, F.flatten(F.transform("turns", segments)).alias("segments"), attachments.alias("attachments"))
            .withColumn("formatted", F.array_join("segments.body", "")))


def read_back(formatted: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """id, formatted, turns (role, text) parsed from the formatted text, and learned, the text under the
    loss mask; control strings are unescaped in both."""
    closed = F.filter(F.split("formatted", r"<\|im_end\|>\n"), lambda t: t != "")

    def turn(t: Column) -> Column:
        line_end = F.locate("\n", t)
        return F.struct(unescape_role(t.substr(F.lit(len(START) + 1), line_end - len(START) - 1)).alias("role"),
                        unescape(t.substr(line_end + 1, F.length(t))).alias("text"))

    return formatted.select(id_col, "formatted", F.transform(closed, turn).alias("turns"), F.array_join(F.transform(
        F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["body"])), "").alias("learned"))


def formatting_digests(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                       text_col: str = "text") -> DataFrame:
    """Format plain text turns and return sizes and digests of what can be read back:
    id, n_turns, turns_sha256, loss_chars, loss_sha256 and formatted_chars."""
    formatted = format_conversations(turns.withColumn("_parts", text_part(F.col(text_col))), id_col, turn_col, role_col, "_parts")
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read_back(formatted, id_col).select(
        id_col, F.size("turns").cast("bigint").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"))
