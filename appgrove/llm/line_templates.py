"""Dropping lines that recur across documents with changing fields, such as notices and menus.

Tokens with digits are always fields. A line that recurs in enough documents but for these is
dropped. Other lines are parsed like log messages, by a tree of fixed depth: first by their
number of tokens, then by their leading tokens. Within a leaf, the tokens that fewer
documents have at their place than the line's other tokens are fields, and a line's template
is the line with its fields left open. Ordinary prose can share such a template by chance, so
it must recur in many more documents, and in a set share of all.

All steps are DataFrame expressions. The texts are cut into lines once; the lines are stored
with their hashes, and only those of busy leaves are read again.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from appgrove.session import work_root

#: The rest of a token from its first digit on; and blanks other than one space, within a line.
_FROM_DIGIT = r"[0-9][^\x20\x09-\x0D]*+"
_WIDE_BLANKS = r"[\x20\x09\x0B-\x0D]{2,}|[\x09\x0B-\x0D]"


@dataclass(frozen=True)
class TemplateRules:
    """When lines count as one template, and when a template is dropped."""

    #: Leading tokens that lead to a leaf of the tree.
    depth: int = 3
    #: Documents in which a line must recur, and their least share of all.
    least_documents: int = 5
    least_share: float = 0.0001
    #: Least share of a template's tokens that aren't fields.
    least_fixed: float = 0.6
    #: Lines of fewer tokens say little, and so do templates with words left open: both must recur in more
    #: documents, so many and in such a share of all.
    least_tokens: int = 4
    weak_documents: int = 25
    weak_share: float = 0.005


def _masked(line: Column) -> Column:
    """A line with tokens one space apart, and those that hold digits left open."""
    # Backwards, the start of such a token follows its digit too, so no token is tried at each of its letters.
    backwards = F.reverse(F.regexp_replace(line, _FROM_DIGIT, "0"))
    fields = F.when(line.rlike("[0-9]"), F.reverse(F.regexp_replace(backwards, _FROM_DIGIT, ">*<"))).otherwise(line)
    return F.trim(F.when(line.rlike(_WIDE_BLANKS), F.regexp_replace(fields, _WIDE_BLANKS, " ")).otherwise(fields))


def _row_keys() -> list[Column]:
    """What tells documents apart: hashes of the id (a null one has its own) and of the text."""
    return [F.xxhash64("doc_id").alias("_id"), F.xxhash64("text").alias("_text")]


def _stored_lines(documents: DataFrame, rules: TemplateRules) -> DataFrame:
    """One row per line: its document, place, masked text, hash, number of tokens and leaf."""
    lines = documents.select(*_row_keys(), F.posexplode(F.split("text", "\n")).alias("place", "line"))
    lines = lines.withColumn("line", _masked(F.col("line")))
    size = F.length("line") - F.length(F.translate("line", " ", "")) + 1
    leaf = F.xxhash64("size", F.substring_index("line", " ", rules.depth))
    lines = lines.withColumn("size", size).withColumns({"key": F.xxhash64("line"), "leaf": leaf})
    # Short lines without letters, such as blank ones, rules and braces, are layout.
    lines = lines.where((F.col("size") >= rules.least_tokens) | F.col("line").rlike(r"\p{L}"))
    path = f"{work_root(documents.sparkSession)}/lines-{uuid.uuid4().hex}"
    lines.write.parquet(path)
    return documents.sparkSession.read.parquet(path)


def _templated_lines(lines: DataFrame, counted: DataFrame, rules: TemplateRules, weak: float) -> DataFrame:
    """Keys of the lines whose template, with words left open, recurs in at least ``weak`` documents.

    ``weak`` is a set share of all documents at least, so the number of leaves that hold as
    many, and of tokens as frequent in them, depends on the documents' length and not on
    their number: both are broadcast.
    """
    leaves = counted.where(F.col("size") >= rules.least_tokens).groupBy("leaf").agg(F.sum("documents").alias("n"), F.count(F.lit(1)).alias("lines"))
    # A leaf with one line has nothing to leave open.
    leaves = leaves.where((F.col("n") >= weak) & (F.col("lines") > 1)).select("leaf")
    busy = lines.join(F.broadcast(leaves), "leaf", "left_semi")
    busy = busy.select("_id", "key", "leaf", "size", "line").checkpoint()
    texts = busy.groupBy("key", "leaf", "size").agg(F.count_distinct("_id").alias("documents"), F.first("line").alias("line")).checkpoint()
    tokens = F.split("line", " ")
    # Tokens are counted past the leading ones, which the whole leaf shares.
    placed = texts.select("key", "leaf", "documents", F.posexplode(tokens).alias("place", "token"))
    placed = placed.where((F.col("place") >= rules.depth) & (F.col("token") != "<*>"))
    fixed = placed.groupBy("leaf", "place", "token").agg(F.sum("documents").alias("n")).where(F.col("n") >= weak)
    at = F.concat_ws(" ", "place", "token")
    fixed = fixed.groupBy("leaf").agg(F.map_from_entries(F.collect_list(F.struct(at, "n"))).alias("fixed"))
    found = F.transform(
        tokens, lambda token, place: F.struct(F.try_element_at("fixed", F.concat_ws(" ", place, token)).alias("n"), place.alias("place"), token.alias("token"))
    )
    later = F.sort_array(F.filter(found, lambda e: e["n"].isNotNull()), asc=False)
    texts = texts.join(F.broadcast(fixed), "leaf", "left").withColumn("later", later)
    entry = F.transform(F.slice(tokens, 1, rules.depth), lambda token, place: F.struct(place.alias("place"), token.alias("token")))
    leading = F.filter(entry, lambda e: e["token"] != "<*>")
    # Fields vary, so their tokens are rarer than the fixed ones around them, however large the leaf is. A
    # template keeps the most frequent tokens, as many as it needs: if lines share more, they share these too.
    needed = F.ceil(rules.least_fixed * F.col("size")).cast("int") - F.size(leading)
    frequent = F.transform(F.slice("later", F.lit(1), F.greatest(needed, F.lit(0))), lambda e: F.struct(e["place"], e["token"]))
    template = F.when(F.col("later").isNull(), leading).otherwise(F.concat(leading, frequent))
    templates = texts.select("key", "leaf", "size", template.alias("template"))
    templates = templates.where(F.size("template") >= rules.least_fixed * F.col("size"))
    templates = templates.select("key", F.xxhash64("leaf", "template").alias("template")).checkpoint()
    recurring = busy.select("_id", "key").join(templates, "key").groupBy("template").agg(F.count_distinct("_id").alias("n"))
    return templates.join(recurring.where(F.col("n") >= weak), "template", "left_semi").select("key")


def _recurring_lines(lines: DataFrame, documents: int, rules: TemplateRules) -> DataFrame:
    """Keys of the lines to drop; a line counts once per document."""
    weak = max(rules.weak_documents, rules.weak_share * documents)
    least = F.when(F.col("size") < rules.least_tokens, weak).otherwise(max(rules.least_documents, rules.least_share * documents))
    counted = lines.groupBy("key", "leaf", "size").agg(F.count_distinct("_id").alias("documents")).checkpoint()
    same = counted.where(F.col("documents") >= least).select("key")
    return same.unionAll(_templated_lines(lines, counted, rules, weak)).distinct()


def without_recurring_lines(documents: DataFrame, rules: TemplateRules | None = None) -> DataFrame:
    """``documents`` with their recurring lines cut from ``text``, and n_lines and n_dropped.

    ``n_lines`` counts the lines before. A null text stays null and has no lines. Repeated
    rows and rows with equal ids stay, and count as one document; so do all rows with a null
    id. A line is dropped everywhere or nowhere.
    """
    rules = rules or TemplateRules()
    lines = _stored_lines(documents, rules)
    keys = _recurring_lines(lines, documents.count(), rules).checkpoint()
    cut = lines.select("_id", "_text", "place", "key").join(keys, "key", "left_semi")
    cut = cut.groupBy("_id", "_text").agg(F.collect_set("place").alias("_cut"))
    joined = documents.drop("n_lines", "n_dropped").select("*", *_row_keys()).join(cut, ["_id", "_text"], "left")
    parts = F.split("text", "\n")
    stay = F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), F.col("_cut"))
    left = F.array_join(F.transform(stay, lambda place: F.get(F.col("_parts"), place)), "\n")
    text = F.when(F.col("_cut").isNull(), F.col("text")).otherwise(left)
    joined = joined.withColumn("_parts", parts)
    columns = [text.alias(c) if c == "text" else F.col(c) for c in documents.columns if c not in ("n_lines", "n_dropped")]
    n_lines = F.when(F.col("text").isNull(), 0).otherwise(F.size("_parts")).cast("bigint")
    n_dropped = F.when(F.col("_cut").isNull(), 0).otherwise(F.size("_cut")).cast("bigint")
    return joined.select(*columns, n_lines.alias("n_lines"), n_dropped.alias("n_dropped"))
