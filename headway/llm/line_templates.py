"""Drop boilerplate lines with a fixed-depth tree of line templates.

A line's way down the tree is its number of tokens and its first tokens, with tokens
that hold a digit read as a variable. Lines that end in one leaf share a template:
the tokens that most of the leaf's distinct lines have in a place, and variables
elsewhere. Its first occurrence stays, all others go. Long lines also hang in a second
tree by their last tokens, which finds those that only begin differently.

Two sentences of one form, such as where two people were born, are no boilerplate. So a
template counts only once many documents have shown it in different wordings; long
lines need but two, since chance does not repeat them. A line that recurs word for word
is boilerplate in any two documents.

Rows of numbers have no words to tell them apart. Lines that are mostly variables
therefore have no template and recur only with the same numbers. Short lines have
none either: they recur only word for word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm.exact_dedup import squeeze_space
from headway.llm.scratch import Scratch

_VARIABLE = "<*>"


def parsed_lines(
    docs: DataFrame, id_col: str, text_col: str, depth: int, min_tokens: int, min_fixed: float, long_line: int
) -> DataFrame:
    """Every line that is not blank: doc_id, line, wording, pattern, tokens and leaves.

    ``wording`` is a hash of the line with single spaces, and ``pattern`` that line with
    variables for tokens that hold a digit. A line of fewer than ``min_tokens`` tokens, or
    with less than ``min_fixed`` of them left, has no leaves; one of ``long_line`` tokens has
    two, by its first and by its last ``depth`` tokens.
    """
    # Inside the generator each line's pattern is worked out once, however often it is used.
    single = F.transform(F.split(text_col, "\n"), lambda line: F.trim(squeeze_space(line)))
    both = F.transform(single, lambda line: F.struct(line.alias("line"), _masked(line).alias("pattern")))
    lines = docs.select(F.col(id_col).alias("doc_id"), F.posexplode(both).alias("line", "both"))
    lines = lines.select("doc_id", "line", F.col("both.line").alias("text"), "both.pattern").where("text != ''")
    tokens = _times("pattern", " ") + 1
    has_template = (tokens >= min_tokens) & (tokens - _times("pattern", _VARIABLE) >= min_fixed * tokens)
    first, last = (F.xxhash64(tokens, F.lit(end), F.substring_index("pattern", " ", end)) for end in (depth, -depth))
    leaves = F.when(tokens >= long_line, F.array(first, last)).otherwise(F.array(first))
    return lines.select(
        "doc_id",
        "line",
        F.xxhash64("text").alias("wording"),
        "pattern",
        tokens.alias("tokens"),
        F.when(has_template, leaves).alias("leaves"),
    )


def _masked(line: Column) -> Column:
    masked = F.regexp_replace(line, r"(?<!\S)[^\s\d]*+\d\S*", _VARIABLE)
    return F.when(line.rlike("[0-9]"), masked).otherwise(line)


def _times(col: str, part: str) -> Column:
    """How often ``part`` stands in the column's text."""
    without = F.replace(F.col(col), F.lit(part), F.lit(""))
    return ((F.length(col) - F.length(without)) / len(part)).cast("int")


def drop_recurring_lines(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    depth: int = 4,
    min_tokens: int = 4,
    min_template_docs: int = 20,
    long_line: int = 50,
    likeness: float = 0.7,
    min_fixed: float = 0.5,
) -> DataFrame:
    """The documents without lines that recur, as they are or as a template.

    Returns doc_id, text, n_lines (before) and n_dropped. A line that occurs word for word
    in two documents or more recurs. A template recurs if ``min_template_docs``
    documents each brought a new wording of it, or two did and it has at least ``long_line``
    tokens. A line follows its leaf's template if it has at least ``likeness``
    of its tokens in common with it, in the same places; at least ``min_fixed`` of its
    tokens must be words in common, not variables. Lines of fewer than ``min_tokens`` tokens
    and lines that are mostly numbers recur only as they are. The occurrence in the document
    with the smallest id stays, as do blank lines. A null text stays null with no lines.
    Rows without an id are neither counted nor changed. Rows that repeat an id are
    treated as one document.
    """
    scratch = Scratch(docs.sparkSession, "line_templates")
    lines = parsed_lines(docs.where(F.col(id_col).isNotNull()), id_col, text_col, depth, min_tokens, min_fixed, long_line)
    keyed = scratch.save("lines", lines.select("doc_id", "line", "wording", "leaves", "tokens"))
    wordings = keyed.groupBy("wording").agg(
        F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"),
        F.first("leaves").alias("leaves"), F.first("tokens").alias("tokens"),
    )
    wordings = scratch.save("wordings", wordings)

    enough = F.count_distinct("first_doc") >= F.when(F.max("tokens") >= long_line, 2).otherwise(min_template_docs)
    placed = wordings.select("wording", "first_doc", "tokens", F.explode("leaves").alias("leaf"))
    shared = placed.groupBy("leaf").agg(enough.alias("enough"), F.count(F.lit(1)).alias("wordings")).where("enough")
    shared = scratch.save("shared", shared.drop("enough"))
    placed = scratch.save("placed", likely_members(placed, shared, "leaf").join(shared, "leaf"))
    # Text is shuffled here once, and then only that of lines whose leaf may hold a recurring template.
    leaves = placed.groupBy("wording").agg(F.collect_list(F.struct("leaf", "wordings")).alias("in_leaves"))
    wanted = likely_members(lines.select("wording", "pattern"), leaves, "wording").join(leaves, "wording")
    patterns = wanted.groupBy("wording").agg(F.first("pattern").alias("pattern"), F.first("in_leaves").alias("in_leaves"))
    patterns = scratch.save("patterns", patterns).select("wording", "pattern", F.inline("in_leaves"))
    follows = _followers(patterns, likeness, min_fixed)
    following = scratch.save("following", placed.join(follows, ["leaf", "wording"], "left_semi"))
    templates = following.groupBy("leaf").agg(enough.alias("enough"), F.min("first_doc").alias("kept_in")).where("enough")
    by_template = following.join(templates, "leaf").select("wording", "kept_in")
    by_wording = wordings.where("first_doc < last_doc").select("wording", F.col("first_doc").alias("kept_in"))
    recurring = by_template.unionByName(by_wording).groupBy("wording").agg(F.min("kept_in").alias("kept_in"))
    recurring = scratch.save("recurring", recurring)
    for done in ("wordings", "shared", "placed", "patterns", "following"):
        scratch.drop(done)

    dropped = (
        likely_members(keyed.select("doc_id", "line", "wording"), recurring, "wording")
        .join(recurring, "wording").where("doc_id != kept_in")
        .groupBy("doc_id").agg(F.collect_set("line").alias("_drop"))
        .withColumnRenamed("doc_id", "_id")
    )
    dropped = scratch.save("dropped", dropped)
    for done in ("lines", "recurring"):
        scratch.drop(done)
    # Only documents that lose a line meet the list of lines; the text of all others stays where it is read.
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.xxhash64(id_col).alias("_hash"))
    changed, same = split_by_members(texts, dropped.select(F.xxhash64("_id").alias("_hash")), "_hash")
    changed = changed.join(dropped, F.col("doc_id") == F.col("_id"), "left").select("doc_id", "text", "_drop")
    same = same.select("doc_id", "text", F.lit(None).cast(dropped.schema["_drop"].dataType).alias("_drop"))
    parts = F.split("text", "\n")
    left = F.filter(parts, lambda _, k: ~F.array_contains("_drop", k))
    return changed.unionByName(same).select(
        "doc_id",
        F.when(F.col("_drop").isNull(), F.col("text")).otherwise(F.array_join(left, "\n")).alias("text"),
        F.coalesce(F.size(parts), F.lit(0)).alias("n_lines"),
        F.when(F.col("_drop").isNull(), 0).otherwise(F.size("_drop")).alias("n_dropped"),
    )


def likely_members(rows: DataFrame, wanted: DataFrame, col: str, slots: int = 1 << 19) -> DataFrame:
    """The rows whose hash ``col`` is in ``wanted``, and a few whose hash is not.

    Made for use before a join on ``col``, so that only few rows without a match are shuffled.
    Every task gets a set of 64 bits in each of ``slots`` slots. That size is fixed; with more
    hashes than bits, more rows without a match stay.
    """
    return split_by_members(rows, wanted, col, slots)[0]


def split_by_members(
    rows: DataFrame, wanted: DataFrame, col: str, slots: int = 1 << 19
) -> tuple[DataFrame, DataFrame]:
    """The rows that ``likely_members`` returns, and all others."""
    slot, bit = F.pmod(F.col(col), F.lit(slots)), F.pmod(F.shiftright(col, 32), F.lit(64)).cast("int")
    mark = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
    marked = wanted.groupBy(slot.alias("_slot")).agg(F.bit_or(mark).alias("_bits"))
    marked = rows.join(F.broadcast(marked), slot == F.col("_slot"), "left")
    likely = F.getbit("_bits", bit) == 1
    return tuple(marked.where(part).select(*rows.columns) for part in (likely, ~F.coalesce(likely, F.lit(False))))


def _followers(lines: DataFrame, likeness: float, min_fixed: float) -> DataFrame:
    """``(leaf, wording)`` of the distinct lines that follow the template of their leaf.

    A token belongs to the template if more than half of the leaf's ``wordings`` have it in
    that place. Tokens are compared by a hash of token and place, so a template is no
    longer than one line.
    """
    tokens = F.transform(
        F.split("pattern", " "),
        lambda token, place: F.struct(F.xxhash64(place, token).alias("mark"), (token != _VARIABLE).alias("word")),
    )
    usual = (
        lines.select("leaf", "wordings", F.inline(tokens))
        .groupBy("leaf", "wordings", "mark", "word")
        .agg(F.count(F.lit(1)).alias("times"))
        .where("2 * times > wordings and wordings > 1")
    )
    template = usual.groupBy("leaf").agg(
        F.collect_list("mark").alias("fixed"), F.collect_list(F.when(F.col("word"), F.col("mark"))).alias("words")
    )
    size = _times("pattern", " ") + 1
    marks = F.transform(F.split("pattern", " "), lambda token, place: F.xxhash64(place, token))
    alike = F.size(F.array_intersect(marks, F.col("fixed"))) >= likeness * size
    worded = F.size(F.array_intersect(marks, F.col("words"))) >= min_fixed * size
    return lines.join(template, "leaf").where(alike & worded).select("leaf", "wording")


def clean_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table without lines that recur across documents."""
    return drop_recurring_lines(spark.read.parquet(f"{data_dir}/documents.parquet"))
