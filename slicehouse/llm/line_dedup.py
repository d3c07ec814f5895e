"""Remove boilerplate lines by mining templates with a log parse tree (He et al., 2017).

Tokens containing digits are masked. Each line is then assigned to a leaf of a fixed-depth tree by
its token count and leading tokens. Within a leaf, token frequencies are counted per position. Each
line keeps its most frequent tokens, and the rest are replaced with wildcards:

    Posted by Ada on Monday   ->   Posted by <*> on <*>

Using frequencies makes the templates independent of row order. Leaves that are small relative to a
task are counted within one partition; larger leaves are partitioned by token. Only DataFrame
functions are used.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slicehouse.llm.documents import (
    min_document_key,
    select_keys_and_texts,
    collapse_whitespace,
    materialize_and_clean_shuffle,
)
from slicehouse.operators.lookup import lookup_join
from slicehouse.operators.salting import SPLITS_PER_TASK
from slicehouse.session import get_shuffle_partitions

WILDCARD = "<*>"
TOKEN_WITH_DIGIT_PATTERN = r"(?<![^ ])[^ 0-9]*+[0-9][^ ]*"
WORD_WITHOUT_DIGIT_PATTERN = r"(?<![^ ])[^ 0-9\p{L}]*+\p{L}[^ 0-9]*+(?![^ ])"


@dataclass(frozen=True)
class TemplateTree:
    """A fixed-depth parse tree that extracts line templates and detects recurring ones.

    Lines share a leaf if they have the same token count and first `depth` tokens. A template keeps
    at least a `similarity` fraction of a line's tokens, and more than just the leading ones. Tokens
    tied in frequency are all kept. A template is recurring if it appears in at least
    `min_documents` distinct documents; duplicate rows count once.

    Two settings affect only the query plan: `local_tokens` caps the tokens in a leaf counted within
    one task, and `broadcast_leaves` caps the number of leaves (16 bytes each) to broadcast.
    """

    depth: int = 2
    similarity: float = 0.6
    min_documents: int = 3
    local_tokens: int = 5_000_000
    broadcast_leaves: int = 4_000_000

    def __post_init__(self) -> None:
        if self.depth < 1 or self.min_documents < 2 or not 0 < self.similarity <= 1:
            raise ValueError(
                "A tree needs a depth, a similarity up to 1, and 2 documents or more"
            )

    def recurring_templates(self, documents: DataFrame) -> DataFrame:
        """Return each recurring `template` with `n_documents` and the smallest ID, `first_doc_id`."""
        templates, lines = self._parse(select_keys_and_texts(documents))
        distinct_templates = templates.select("template_id", "template").dropDuplicates(
            ["template_id"]
        )
        return distinct_templates.join(self._recurring(lines), "template_id").select(
            "template", "n_documents", F.col("first.doc_id").alias("first_doc_id")
        )

    def remove_lines(self, documents: DataFrame, keep_first: bool = True) -> DataFrame:
        """Remove recurring lines, returning `doc_id`, `text`, `n_lines` and `n_removed` per row.

        With `keep_first`, the document with the smallest ID retains a template's lines, so that
        duplicated text is not lost from the corpus entirely. Text is split on line feeds. Blank
        lines and lines repeated only within one document are always kept. A null or empty text
        counts as one blank line.

        Long texts are processed in full, duplicate rows get identical results, and null IDs sort
        last. Other columns are ignored, and empty input produces an empty result.
        """
        texts = select_keys_and_texts(documents)
        _, lines = self._parse(texts)
        recurring_lines = lookup_join(
            lines, materialize_and_clean_shuffle(self._recurring(lines)), "template_id"
        )
        if keep_first:
            recurring_lines = recurring_lines.filter(F.col("doc") != F.col("first"))
        removals = materialize_and_clean_shuffle(
            recurring_lines.groupBy("doc").agg(
                F.collect_set("line_no").alias("removed")
            )
        )

        with_removals = texts.join(removals, "doc", "left").select(
            "doc.doc_id",
            F.split("text", "\n").alias("lines"),
            F.coalesce("removed", F.array()).alias("removed"),
        )
        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.size("lines") - 1), "removed"
        )
        return with_removals.select(
            "doc_id",
            F.array_join(
                F.transform(retained_indices, lambda i: F.col("lines")[i]), "\n"
            ).alias("text"),
            F.size("lines").cast("bigint").alias("n_lines"),
            F.size("removed").cast("bigint").alias("n_removed"),
        )

    def _parse(self, texts: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return templates and per-line `template_id`s for leaves where a template could recur."""
        lines = self._lines(texts)
        leaves = materialize_and_clean_shuffle(lines.select("leaf", "length"))
        leaf_sizes = leaves.groupBy("leaf").agg(F.count("*"), F.sum("length"))
        leaf_sizes = leaf_sizes.toDF("leaf", "lines", "size")
        candidate_leaves = materialize_and_clean_shuffle(
            leaf_sizes.filter(F.col("lines") >= self.min_documents).drop("lines")
        )
        n_leaves, n_tokens = candidate_leaves.agg(F.count("*"), F.sum("size")).first()
        tokens_per_split = (
            (n_tokens or 0)
            / get_shuffle_partitions(texts.sparkSession)
            / SPLITS_PER_TASK
        )
        is_small = F.col("size") <= min(self.local_tokens, tokens_per_split)
        candidate_leaves = candidate_leaves.select("leaf", is_small.alias("is_small"))
        if n_leaves <= self.broadcast_leaves:
            candidate_lines = lines.join(F.broadcast(candidate_leaves), "leaf")
        else:
            candidate_lines = lookup_join(
                lines, candidate_leaves, "leaf", keys_like=leaves
            )
        candidate_lines = materialize_and_clean_shuffle(
            candidate_lines.withColumn("shape_id", F.xxhash64("shape"))
        )

        templates = materialize_and_clean_shuffle(self._templates(candidate_lines))
        template_ids = templates.select("shape_id", "template_id")
        parsed_lines = lookup_join(
            candidate_lines.select("doc", "line_no", "shape_id"),
            template_ids,
            "shape_id",
        )
        return templates, materialize_and_clean_shuffle(parsed_lines.drop("shape_id"))

    def _lines(self, texts: DataFrame) -> DataFrame:
        """Return each non-blank line's masked text (`shape`), token count (`length`) and `leaf`."""
        lines = texts.select(
            "doc", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
        )
        normalized = lines.filter(F.col("line").rlike(r"[^\x09-\x0D\x20]")).select(
            "doc", "line_no", F.trim(collapse_whitespace("line")).alias("line")
        )
        # Leave numeric-only lines unmasked, or all tables of the same width would share a template.
        line = F.col("line")
        should_mask = line.rlike("[0-9]") & line.rlike(WORD_WITHOUT_DIGIT_PATTERN)
        shape = F.when(
            should_mask, F.regexp_replace(line, TOKEN_WITH_DIGIT_PATTERN, WILDCARD)
        )
        masked = normalized.select(
            "doc", "line_no", F.coalesce(shape, line).alias("shape")
        )
        leaf = F.xxhash64("length", F.substring_index("shape", " ", self.depth))
        return masked.withColumn("length", F.size(F.split("shape", " "))).withColumn(
            "leaf", leaf
        )

    def _votes(self, candidate_lines: DataFrame) -> DataFrame:
        """Return ordered `tokens` per `shape_id`, with per-position counts in the leaf (`votes`)."""

        def explode_tokens(shapes: DataFrame) -> DataFrame:
            exploded = F.posexplode(F.split("shape", " ")).alias("place", "token")
            tokens = shapes.select("leaf", "shape_id", "count", exploded)
            return tokens.withColumn("cell", F.xxhash64("leaf", "place", "token"))

        def collect_tokens(counted_tokens: DataFrame) -> DataFrame:
            sorted_tokens = F.sort_array(
                F.collect_list(F.struct("place", "token", "votes"))
            )
            return counted_tokens.groupBy("leaf", "shape_id").agg(
                sorted_tokens.alias("tokens")
            )

        is_small = F.col("is_small")
        group_cols = ("leaf", "shape_id", "shape")
        small_leaves, large_leaves = (
            candidate_lines.filter(condition).groupBy(*group_cols).count()
            for condition in (is_small, ~is_small)
        )
        token_frequency = F.sum("count").over(Window.partitionBy("cell", "leaf"))
        small_leaf_tokens = explode_tokens(small_leaves.repartition("leaf")).withColumn(
            "votes", token_frequency
        )
        large_leaf_tokens = materialize_and_clean_shuffle(explode_tokens(large_leaves))
        token_counts = large_leaf_tokens.groupBy("cell").agg(
            F.sum("count").alias("votes")
        )
        return collect_tokens(small_leaf_tokens).union(
            collect_tokens(lookup_join(large_leaf_tokens, token_counts, "cell"))
        )

    def _templates(self, candidate_lines: DataFrame) -> DataFrame:
        """Return the `template` and its hash, `template_id`, for each `shape_id`."""
        length = F.size("tokens")
        min_constants = F.ceil(F.round(length * self.similarity, 6))
        n_constants = F.greatest(
            min_constants, F.least(length, F.lit(self.depth + 1))
        ).cast("int")
        min_frequency = F.element_at(
            F.sort_array("tokens.votes", asc=False), n_constants
        )

        def mask_rare_token(token: Column, threshold: Column) -> Column:
            return F.when(token["votes"] >= threshold, token["token"]).otherwise(
                WILDCARD
            )

        template_tokens = F.zip_with(
            "tokens", F.array_repeat(min_frequency, length), mask_rare_token
        )
        template = F.array_join(template_tokens, " ").alias("template")
        templates = self._votes(candidate_lines).select("shape_id", template)
        return templates.withColumn("template_id", F.xxhash64("template"))

    def _recurring(self, lines: DataFrame) -> DataFrame:
        docs_by_template = (
            lines.select("template_id", "doc").distinct().groupBy("template_id")
        )
        doc_counts = docs_by_template.agg(
            F.count("*").alias("n_documents"), min_document_key().alias("first")
        )
        return doc_counts.filter(F.col("n_documents") >= self.min_documents)
