"""Pseudonymization of PII and secrets with realistic surrogates, using only DataFrame operations.

Masks such as "[EMAIL]" teach a model to generate masks and make entities indistinguishable. Instead, each entity
maps to one surrogate of the same type across the corpus, and distinct entities get distinct surrogates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterlake.llm.corpus import row_key, text_or_empty
from quarterlake.llm.pii_detection import (
    NAME_KINDS,
    split_at_name_words,
    gaps,
    extract_mentions,
    parts,
)
from quarterlake.llm.surrogates import (
    assign_surrogates,
    canonical,
    match_mention_format,
)
from quarterlake.operators.joins import salted_join
from quarterlake.session import materialize

# Binary search step sizes, covering an array of any length.
STRIDES = [1 << bit for bit in range(30, -1, -1)]


def replace_entities(docs: DataFrame, key: str) -> DataFrame:
    """Replace entities with surrogates derived from ``key``, returning ``doc_id, text, n_entities, entities`` per row.

    ``entities`` lists the ``kind`` and ``surrogate`` of each replacement in order, never the original value. Once a
    word is detected as part of a person's name, it is replaced throughout that text, even on its own. All other
    characters are preserved, so texts without entities are unchanged, including null and empty ones. Texts are never
    truncated, and the leftmost of overlapping mentions takes precedence. Duplicate rows and null ids pass through.
    Other columns are ignored, and empty input produces empty output. Original values are staged under
    ``spark.checkpoint.dir``, which must have the same access restrictions as the corpus.
    """
    rows = _apply_surrogates(docs.select("doc_id", "text"), key)
    return rows.select(
        "row.doc_id",
        "text",
        F.size("entities").cast("bigint").alias("n_entities"),
        "entities",
    )


def pseudonymize_documents(docs: DataFrame, key: str) -> DataFrame:
    """Rewrite ``text`` as in :func:`replace_entities`, keeping all columns and updating ``n_chars`` for edited rows."""
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars",
            F.when(F.size("entities") > 0, F.length("text")).otherwise(
                F.col("row.n_chars")
            ),
        )
    return _apply_surrogates(docs, key).select(row.alias("row")).select("row.*")


def _apply_surrogates(docs: DataFrame, key: str) -> DataFrame:
    """Return each ``row`` with its rewritten ``text`` and ``entities``. Only texts with a mention are rescanned."""
    rows = docs.select(row_key().alias("row_key"), F.struct("*").alias("row"))
    rows = rows.join(_build_edits(docs, key), "row_key", "left")
    rows = rows.withColumn(
        "gaps", F.when(F.isnotnull("edits"), gaps(text_or_empty("row.text")))
    )

    def render_edit(edit: Column) -> Column:
        gap = F.when(edit["part"] == 0, F.col("gaps")[edit["mention"]]).otherwise("")
        return F.concat(
            _gap_segments(gap),
            F.array(
                _output_segment(edit["cue"]),
                _output_segment(edit["surrogate"], edit["kind"]),
            ),
        )

    segments = F.concat(
        F.flatten(F.transform("edits", render_edit)),
        _gap_segments(F.element_at("gaps", -1)),
    )
    rows = rows.withColumn("pieces", F.when(F.isnotnull("edits"), segments))
    text = F.coalesce(F.array_join("pieces.surrogate", ""), "row.text")
    entities = F.coalesce(
        F.filter("pieces", lambda segment: segment["kind"].isNotNull()), F.array()
    )
    return rows.select("row", text.alias("text"), entities.alias("entities"))


def _output_segment(text: Column, kind: Column | None = None) -> Column:
    """Build an output segment: a surrogate if ``kind`` is set, otherwise unchanged text."""
    return F.struct(F.lit(kind).cast("string").alias("kind"), text.alias("surrogate"))


def _gap_segments(gap: Column) -> Column:
    """Split a gap between mentions into segments, replacing words found in the row's sorted ``names``."""

    def replace_name(word: Column) -> Column:
        def bisect(low: Column, stride: Column) -> Column:
            return F.when(
                F.get("names", low + stride)["value"] <= word, low + stride
            ).otherwise(low)

        def build_segment(index: Column) -> Column:
            name = F.get("names", index)
            return F.when(
                name["value"] == word, _output_segment(name["surrogate"], name["kind"])
            ).otherwise(_output_segment(word))

        return F.aggregate(F.lit(STRIDES), F.lit(0), bisect, build_segment)

    return F.when(
        F.size("names") > 0, F.transform(split_at_name_words(gap), replace_name)
    ).otherwise(F.array(_output_segment(gap)))


def _build_edits(docs: DataFrame, key: str) -> DataFrame:
    """Collect sorted ``edits`` and ``names`` for each ``row_key`` with mentions. Both are bounded by text length."""
    kind, value = F.col("kind"), F.col("value")
    mentions = docs.select(row_key().alias("row_key"), text_or_empty().alias("text"))
    mentions = mentions.select(
        "row_key",
        F.posexplode(extract_mentions(F.col("text"))).alias("mention", "words"),
    )
    mentions = mentions.select(
        "row_key", "mention", F.posexplode(parts(F.col("words"))).alias("part", "found")
    )
    mentions = mentions.select("row_key", "mention", "part", "found.*")
    mentions = materialize(mentions.withColumn("canonical", canonical(kind, value)))

    surrogates = assign_surrogates(mentions.select("kind", "canonical").distinct(), key)
    formatted = match_mention_format(kind, value, F.col("surrogate")).alias("surrogate")
    edit = F.struct("mention", "part", "kind", "cue", formatted)
    name = F.when(kind.isin(*NAME_KINDS), F.struct("value", "kind", "surrogate"))
    replacements = salted_join(mentions, surrogates, ["kind", "canonical"], "inner")
    return replacements.groupBy("row_key").agg(
        F.sort_array(F.collect_set(edit)).alias("edits"),
        F.sort_array(F.collect_set(name)).alias("names"),
    )
