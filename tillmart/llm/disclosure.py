"""Redacting personal data, along with the terms that could re-identify it.

The protected entities are the identifiers found in the corpus. Masking one is not enough if a
rare name in the same text reveals its owner. A term's disclosure is its pointwise mutual
information with the entity, divided by the entity's information content, both estimated from
document counts over the whole corpus. The model follows Sanchez and Batet, "C-sanitized: a privacy
model for document redaction and sanitization" (2016). Everything here runs as DataFrame
expressions, and only documents that mention an entity are ever shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmart.functions.arrays import let
from tillmart.llm.columns import sorted_contains
from tillmart.llm.identifiers import find_mentions
from tillmart.llm.spans import find_match_spans, replace_spans
from tillmart.operators.joins import lookup_join
from tillmart.operators.rows import evaluate_once
from tillmart.session import materialize_as_files

TERM_KIND = "term"
REDACTION_PLACEHOLDER = "[REMOVED]"

_TERM_CHARACTERS = r"\p{L}\p{M}\p{N}"

# Broadcast the counts of the most frequent short forms. All other counts use a shuffle join.
_BROADCAST_FORMS = 100_000
_BROADCAST_FORM_BYTES = 64

# Prevents rounding errors from pruning a pair whose disclosure is exactly at the threshold.
_TOLERANCE_FACTOR = 1 + 1e-9


def initial_letters(term: Column) -> Column:
    """Truncate a term to its first half (at most three characters) and append an asterisk."""
    prefix_length = F.least(F.shiftright(F.length(term), 1), F.lit(3))
    return F.concat(F.substring(term, 1, prefix_length), F.lit("*"))


def _blank_mentions(text: Column, mentions: Column) -> Column:
    """Replace mentions with spaces so that their contents are not extracted as terms."""
    return replace_spans(text, mentions, lambda _, width: F.repeat(F.lit(" "), width))


def _apply_replacements(text: Column, spans: Column) -> Column:
    return replace_spans(text, spans, lambda span, _: span["replacement"])


@dataclass(frozen=True)
class Sanitiser:
    """Masks identifiers and any terms in the same documents that disclose them.

    A term is a case-insensitive run of letters and digits. It co-occurs with an entity if both
    appear anywhere in the same text. If its disclosure is at least `threshold`, it is replaced
    throughout those texts by the output of `generalise`, which must not itself be a term. If the
    generalised form also reaches the threshold, the term is removed instead. `names` lists
    additional entities to protect.

    Most personal data occurs only once, so by default terms found nowhere else in the corpus are
    masked too. Raise `min_support` to require co-occurrence in that many distinct texts.
    """

    threshold: float = 0.9
    min_support: int = 1
    generalise: Callable[[Column], Column] = initial_letters
    names: Sequence[str] = ()

    def find_spans(self, documents: DataFrame) -> DataFrame:
        """Return `doc_id`, the `spans` to redact and the sanitised `text` for each input row.

        A span has `kind`, `start`, `end` and `replacement`; identifiers come first, then terms.
        Texts are never truncated. Those without identifiers, including null and empty texts, have
        no spans and are unchanged. Duplicate rows get identical results; they add to the counts
        but not to the support. Other columns are ignored, and empty input returns no rows.
        """
        text = _apply_replacements(F.col("document.text"), F.col("spans"))
        annotated = self._annotate(documents.select("doc_id", "text"))
        return annotated.select("document.doc_id", "spans", text.alias("text"))

    def sanitise(self, documents: DataFrame) -> DataFrame:
        """Return all rows and columns of `documents`, with `text` sanitised as in `find_spans`."""
        text = _apply_replacements(F.col("document.text"), F.col("spans"))
        sanitised = F.col("document").withField("text", text)
        return (
            self._annotate(documents)
            .select(sanitised.alias("document"))
            .select("document.*")
        )

    def _annotate(self, documents: DataFrame) -> DataFrame:
        text = F.col("document.text")
        mentions = F.col("mentions")
        nested = documents.select(F.struct("*").alias("document"))
        scanned = evaluate_once(nested, {"mentions": find_mentions(text, self.names)})
        digest = F.substring(F.unhex(F.sha2(text, 256)), 1, 16).alias("digest")
        pii_docs = materialize_as_files(
            scanned.filter(F.size(mentions) > 0).select("*", digest)
        )

        entities = materialize_as_files(self._entities(pii_docs, documents.count()))
        forms = materialize_as_files(
            scanned.select(F.explode(self._forms(text, mentions)).alias("form"))
            .groupBy("form")
            .agg(F.count("*").alias("with_form"))
        )
        pairs = materialize_as_files(self._pairs(pii_docs, entities, forms))
        risky_pairs = self._disclosures(pairs).filter(
            F.col("disclosure") >= self.threshold
        )
        risky_forms = (
            lookup_join(
                pairs,
                risky_pairs.select("entity", "form"),
                ["entity", "form"],
                "left_semi",
            )
            .groupBy("digest")
            .agg(F.sort_array(F.collect_set("form")).alias("risky"))
        )

        masks = F.transform(
            mentions,
            lambda span: span.dropFields("entity").withField(
                "replacement", F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            ),
        )
        search_text = F.when(
            F.col("risky").isNotNull(), _blank_mentions(text, mentions)
        ).otherwise("")
        spans = F.concat(
            masks, let(search_text, lambda x: self._term_spans(x, F.col("risky")))
        )
        clean_docs = scanned.filter(F.size(mentions) == 0).select(
            "document", masks.alias("spans")
        )
        return clean_docs.union(
            lookup_join(pii_docs, risky_forms, ["digest"]).select("document", spans)
        )

    def _forms(self, text: Column, mentions: Column) -> Column:
        """Extract the distinct terms of the full text, along with their generalisations."""
        raw_terms = let(
            F.split(
                F.concat(F.lit(" "), _blank_mentions(text, mentions), F.lit(" ")),
                f"[^{_TERM_CHARACTERS}]+",
            ),
            lambda parts: F.slice(parts, 2, F.size(parts) - 2),
        )
        return let(
            F.array_distinct(F.transform(raw_terms, lambda term: F.lower(term))),
            lambda terms: F.concat(
                terms,
                F.array_distinct(
                    F.transform(terms, lambda term: self.generalise(term))
                ),
            ),
        )

    def _entities(self, pii_docs: DataFrame, total_docs: int) -> DataFrame:
        """Return a row per `digest` and `entity`, with the text's `copies` and entity's `prior`.

        A form can co-occur in at most all of an entity's documents, so it cannot disclose the
        entity if it appears in more than `ceiling` documents. Entities found in exactly the same
        texts are disclosed by the same forms, so they are deduplicated to one representative. A
        list of addresses therefore generates only as many pairs as a single address.
        """
        mentions = (
            pii_docs.select(
                "digest", F.explode(F.array_distinct("mentions.entity")).alias("entity")
            )
            .groupBy("digest", "entity")
            .agg(F.count("*").alias("copies"))
        )
        hashes = (
            F.bit_xor(F.xxhash64(F.substring("digest", start, 8))) for start in (1, 9)
        )
        prior = F.col("with_entity") / max(total_docs, 1)
        max_doc_freq = (
            F.col("with_entity") * F.pow(prior, self.threshold - 1) * _TOLERANCE_FACTOR
        )
        representatives = (
            mentions.groupBy("entity")
            .agg(
                F.sum("copies").alias("with_entity"),
                F.array(*hashes).alias("digest_of_texts"),
            )
            .groupBy("with_entity", "digest_of_texts")
            .agg(F.min("entity").alias("entity"))
            .select("entity", prior.alias("prior"), max_doc_freq.alias("ceiling"))
        )
        return lookup_join(mentions, representatives, ["entity"], "inner")

    def _pairs(
        self, pii_docs: DataFrame, entities: DataFrame, forms: DataFrame
    ) -> DataFrame:
        """Pair `entities` with each `form` in their text found in at most `ceiling` documents."""
        texts = pii_docs.groupBy("digest").agg(
            F.first("document.text").alias("text"),
            F.first("mentions").alias("mentions"),
        )
        ceilings = entities.groupBy("digest").agg(F.max("ceiling").alias("ceiling"))
        exploded_form = F.explode(self._forms(F.col("text"), F.col("mentions"))).alias(
            "form"
        )
        frequent_forms = (
            forms.filter(F.octet_length("form") <= _BROADCAST_FORM_BYTES)
            .orderBy(F.desc("with_form"), "form")
            .limit(_BROADCAST_FORMS)
        )
        is_rare = F.col("with_form") <= F.col("ceiling")
        candidates = (
            texts.join(ceilings, "digest")
            .select("digest", "ceiling", exploded_form)
            .join(F.broadcast(frequent_forms), "form", "left")
            .filter(F.isnull("with_form") | is_rare)
            .drop("with_form")
        )
        rare_forms = (
            lookup_join(candidates, forms, ["form"], "inner")
            .filter(is_rare)
            .drop("ceiling")
        )
        return (
            lookup_join(rare_forms, entities, ["digest"], "inner")
            .filter(is_rare)
            .drop("ceiling")
        )

    def _disclosures(self, pairs: DataFrame) -> DataFrame:
        """Compute `disclosure` for each pair that meets `min_support`.

        The value is null if the entity appears in every document.
        """
        counts = (
            pairs.groupBy("entity", "form", "prior", "with_form")
            .agg(F.sum("copies").alias("with_both"), F.count("*").alias("support"))
            .filter(F.col("support") >= self.min_support)
        )
        mutual_information = F.log(F.col("with_both") / F.col("with_form")) - F.log(
            "prior"
        )
        return counts.withColumn(
            "disclosure", F.try_divide(mutual_information, -F.log("prior"))
        )

    def _term_spans(self, text: Column, risky_forms: Column) -> Column:
        def redact(span: Column) -> Column:
            generalised = self.generalise(F.lower(span["value"]))
            replacement = F.when(
                ~sorted_contains(risky_forms, generalised), generalised
            ).otherwise(REDACTION_PLACEHOLDER)
            return F.struct(
                F.lit(TERM_KIND).alias("kind"),
                span["start"].alias("start"),
                span["end"].alias("end"),
                replacement.alias("replacement"),
            )

        terms = find_match_spans(text, f"[{_TERM_CHARACTERS}]+")
        return F.transform(
            F.filter(
                terms, lambda span: sorted_contains(risky_forms, F.lower(span["value"]))
            ),
            redact,
        )
