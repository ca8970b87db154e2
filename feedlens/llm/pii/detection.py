"""Classify candidate PII spans and redact the accepted ones. Both steps run inside the JVM, without a shuffle."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm.common.batches import unique_column_name
from feedlens.llm.common.expressions import let, prefix_scan, with_struct_fields_once
from feedlens.llm.pii.boosting import (
    Calibration,
    Tree,
    fit_trees,
    margin_sql,
    predict_margins,
    select_threshold,
)
from feedlens.llm.pii.candidates import (
    FEATURES,
    KINDS,
    extract_features,
    find_candidates,
)

_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


@dataclass(frozen=True)
class PiiModel:
    """Boosted trees over candidate features, with probability calibration and a decision threshold per kind."""

    trees: list[Tree]
    calibration: Calibration
    thresholds: dict[str, float]


def train_pii(
    annotated: DataFrame,
    max_candidates: int = 50_000,
    num_trees: int = 30,
    max_depth: int = 5,
    false_negative_cost: float = 1.5,
) -> PiiModel:
    """Train a candidate classifier from ``text`` and its ground-truth ``spans``, using at most ``max_candidates``.

    A candidate is positive if its intersection over union with a ground-truth span of the same kind exceeds 0.5. The
    trees are fitted on three quarters of the texts. The rest are held out for calibration and per-kind threshold
    selection, where a false negative costs as much as ``false_negative_cost`` false positives. The model never
    accepts a kind that has no positive candidates.
    """

    def matches_candidate(span: Column) -> Column:
        overlap = F.least(span["end"], "proposal.end") - F.greatest(
            span["start"], "proposal.start"
        )
        extent = F.greatest(span["end"], "proposal.end") - F.least(
            span["start"], "proposal.start"
        )
        return (span["kind"] == F.col("proposal.kind")) & (2 * overlap > extent)

    candidates = annotated.select(
        "text",
        "spans",
        F.posexplode(find_candidates(F.col("text"))).alias("number", "proposal"),
    )
    examples = candidates.select(
        F.xxhash64("text").alias("draw"),
        "number",
        "proposal.kind",
        F.coalesce(F.exists("spans", matches_candidate), F.lit(False)).alias("right"),
        extract_features(F.col("proposal")).alias("features"),
    )
    rows = examples.orderBy("draw", "number").limit(max_candidates).collect()
    features = np.array([row.features for row in rows]).reshape(-1, len(FEATURES))
    labels = np.array([row.right for row in rows], bool)
    kinds = np.array([row.kind for row in rows], str)
    is_holdout = np.array([row.draw % 4 == 0 for row in rows], bool)

    trees = fit_trees(features[~is_holdout], labels[~is_holdout], num_trees, max_depth)
    margins = predict_margins(trees, features)
    calibration = Calibration.fit(margins[is_holdout], labels[is_holdout])
    thresholds = {}
    for kind in sorted(set(kinds[labels].tolist())):
        kind_mask = is_holdout & (kinds == kind)
        thresholds[kind] = select_threshold(
            calibration.of_array(margins[kind_mask]),
            labels[kind_mask],
            false_negative_cost,
        )
    return PiiModel(trees, calibration, thresholds)


def find_pii(documents: DataFrame, model: PiiModel) -> DataFrame:
    """Scan each ``text`` in full and add its PII ``spans``, sorted by start and then in :data:`KINDS` order.

    A span has ``start`` and exclusive ``end`` in code points, ``kind``, ``certain`` and ``probability``. Well-formed
    email addresses, IPv4 addresses, card numbers and international phone numbers are ``certain`` and always included,
    even if they overlap. Any other span is included if the model accepts it and it is not nested in another span.

    Null or empty text has no spans. Rows are processed independently. Existing columns are kept, except ``spans``.
    """
    temp_col = unique_column_name()
    candidates = F.transform(
        find_candidates(F.col("text")),
        lambda span: span.withField(
            "features", F.when(~span["certain"], extract_features(span))
        ),
    )
    margins = F.expr(
        f"transform({temp_col}, each -> if(each.certain, NULL, {margin_sql(model.trees, 'each.features')}))"
    )
    thresholds = F.create_map(
        *(
            F.lit(item)
            for kind in KINDS
            for item in (kind, model.thresholds.get(kind, 2.0))
        )
    )

    def score_candidate(candidate: Column, margin: Column) -> Column:
        probability = F.coalesce(model.calibration.of_column(margin), F.lit(1.0)).alias(
            "probability"
        )
        return F.struct(
            *(
                candidate[field].alias(field)
                for field in ("start", "end", "kind", "certain")
            ),
            probability,
        )

    def is_accepted(span: Column) -> Column:
        return span["certain"] | (span["probability"] >= thresholds[span["kind"]])

    accepted = _drop_nested_spans(
        F.filter(F.zip_with(temp_col, margins, score_candidate), is_accepted)
    )
    spans = _sort_spans(
        accepted,
        lambda span: [span["start"], F.array_position(F.lit([*KINDS]), span["kind"])],
    )
    with_candidates = with_struct_fields_once(
        documents, F.struct(candidates.alias(temp_col))
    )
    return with_struct_fields_once(
        with_candidates, F.struct(spans.alias("spans"))
    ).drop(temp_col)


def redact_pii(documents: DataFrame, model: PiiModel) -> DataFrame:
    """Replace each span that :func:`find_pii` detects in ``text`` with a placeholder for its kind, e.g. ``[EMAIL]``.

    Overlapping spans are merged and take the kind of the first. Null text stays null, and other columns are
    unchanged.
    """
    with_spans = find_pii(documents.select(F.struct("*").alias("row"), "text"), model)
    redacted = F.when(
        F.size("spans") > 0, _redact_spans(F.col("text"), F.col("spans"))
    ).otherwise(F.col("text"))
    return with_spans.select(
        F.col("row").withField("text", redacted).alias("row")
    ).select("row.*")


def _sort_spans(spans: Column, key_fn) -> Column:
    def with_sort_keys(span: Column) -> Column:
        return F.struct(
            *(key.alias(f"key{index}") for index, key in enumerate(key_fn(span))),
            span.alias("span"),
        )

    return F.sort_array(F.transform(spans, with_sort_keys))["span"]


def _running_max_end(spans: Column) -> Column:
    """Return an array whose element ``i`` is the maximum end offset of the first ``i`` spans."""
    return let(spans["end"], lambda ends: prefix_scan(ends, F.greatest))


def _drop_nested_spans(spans: Column) -> Column:
    def filter_nested(ordered: Column) -> Column:
        return let(
            _running_max_end(ordered),
            lambda max_ends: F.filter(
                ordered,
                lambda span, index: span["certain"] | (span["end"] > max_ends[index]),
            ),
        )

    sorted_spans = _sort_spans(
        spans,
        lambda span: [
            span["start"],
            -span["end"],
            ~span["certain"],
            -span["probability"],
        ],
    )
    return let(sorted_spans, filter_nested)


def _redact_spans(text: Column, spans: Column) -> Column:
    """Replace ``spans`` with placeholders. The text is sliced as fixed-width UTF-32 to avoid scanning for offsets."""

    def build_redacted_text(context: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            segment = F.substring(context["wide"], 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), segment), "UTF-32")

        def redact_segment(span: Column, index: Column) -> Column:
            placeholder = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            start = context["reach"][index]
            return F.when(
                span["start"] >= start,
                F.concat(slice_text(start, span["start"]), placeholder),
            )

        return F.concat_ws(
            "",
            F.transform(spans, redact_segment),
            slice_text(F.element_at(context["reach"], -1), F.length(text)),
        )

    return let(
        F.struct(
            F.encode(text, "UTF-32").alias("wide"),
            _running_max_end(spans).alias("reach"),
        ),
        build_redacted_text,
    )
