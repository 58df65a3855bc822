"""Licence detection for every file in a directory tree, using built-in Spark functions.

Notices anywhere in a file, and whole licence files, are matched against templates by the cosine
similarity of their sparse TF-IDF vectors. A file without a notice inherits the licence of the
nearest ancestor directory that contains a licence file.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_size,
    coalesce,
    col,
    concat,
    count,
    explode,
    get,
    greatest,
    isnull,
    lit,
    log,
    log1p,
    lower,
    max_by,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    split,
    sqrt,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from gamekin.llm.documents import let, text_or_empty
from gamekin.llm.licence_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from gamekin.operators.skew import join_skewed
from gamekin.sources.workspace import materialize, stored

MIN_SIMILARITY = 0.7
# Assigned to a licence file that matches no template.
UNKNOWN = "NOASSERTION"

_LICENCE_FILE_PATTERN = (
    r"(?i)^((un)?licen[cs]e|copying)([-_][^.]*|-[\w.-]*\d)?(\.(txt|md|rst|lesser))?$"
)
# Keywords that mark a line as a possible part of a licence notice.
_LICENCE_KEYWORD_PATTERN = (
    r"(?i)\b(?=[cdglmprsuw])((un)?licen[cs]|copyright|rights|permi[st]|warrant|(re)?distribut|liab"
    r"|public domain|creative commons|spdx|cc0|cc[- ]by|l?gpl|mpl)"
)
# Matches a copyright statement, whose years and holder names are irrelevant to the licence.
_COPYRIGHT_HOLDER_PATTERN = (
    r"(?m)(copyright|©)(\s|\(c\)|©)*+\d{4}.*?(?=all rights reserved|\.\s|$)"
)
_TERM_PATTERN = r"\p{L}+|\d+(\.[1-9]\d*)?"
# Maximum distance between consecutive keyword lines when extracting a notice as a single line,
# a paragraph and a whole header, respectively.
_LINE_STEPS = (0, 1, 6)


@stored
def scan_licences(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Return `licence`, `similarity` and the `stated_in` path per (`doc_id`, `path`, `text`) row.

    `templates` holds (licence, text) pairs. If a file has several matches, or a directory several
    licence files, grants rank ahead of "all rights reserved", then by highest similarity, then by
    name. An unmatched licence file is `UNKNOWN` and overrides those in ancestor directories.
    `inherited` flags a licence taken from a directory. All four columns are null if none is found.

    Paths are split on "/", ignoring empty parts. A row with a null path neither inherits nor
    propagates a licence. Null and empty texts contain no notice. Duplicate rows and paths each get
    a result, other columns are ignored, and empty input produces an empty result.
    """
    path_parts = F.filter(split("path", "/"), lambda part: ~part.isin("", "."))
    file_name = try_element_at(path_parts, lit(-1))
    text = text_or_empty()
    is_licence_file = coalesce(file_name.rlike(_LICENCE_FILE_PATTERN), lit(False))
    notices = concat(
        when(is_licence_file, array(text)).otherwise(array()),
        when(
            text.rlike(_LICENCE_KEYWORD_PATTERN),
            let(split(text, "\n"), _extract_notices),
        ).otherwise(array()),
    )
    scanned = materialize(
        files.select(
            "doc_id",
            "path",
            F.slice(path_parts, 1, greatest(size(path_parts) - 1, lit(0))).alias(
                "directory"
            ),
            is_licence_file.alias("is_licence_file"),
            array_distinct(transform(notices, _tokenize_notice)).alias("notices"),
        )
    ).withColumn(
        "holder", xxhash64(transform("notices", lambda terms: xxhash64(terms)))
    )

    notice_terms = scanned.select(
        "holder", explode("notices").alias("terms")
    ).distinct()
    notice_terms = materialize(notice_terms.withColumn("notice", xxhash64("terms")))
    matches = _find_best_matches(
        notice_terms.select("notice", "terms").distinct(), templates, min_similarity
    )
    best_matches = join_skewed(notice_terms, matches, ["notice"]).groupBy("holder")
    best_matches = best_matches.agg(F.min("match").alias("match"))
    unknown_match = when(
        col("is_licence_file"),
        _build_match_struct(lit(UNKNOWN), lit(None).cast("double")),
    )
    file_matches = materialize(
        join_skewed(
            scanned.drop("notices"), best_matches, ["holder"], "left"
        ).withColumn(
            "match", coalesce("match", unknown_match).withField("path", col("path"))
        )
    )
    resolved_match = coalesce("match", "above")
    return join_skewed(
        file_matches, _resolve_directory_licences(file_matches), ["directory"], "left"
    ).select(
        "doc_id",
        "path",
        resolved_match["licence"].alias("licence"),
        resolved_match["similarity"].alias("similarity"),
        resolved_match["path"].alias("stated_in"),
        when(resolved_match.isNotNull(), isnull("match")).alias("inherited"),
    )


def _extract_notices(lines: Column) -> Column:
    """Extract candidate notices: spans of `lines` with closely spaced licence keywords."""

    def extract_spans(keyword_indices: Column, max_step: int) -> Column:
        def make_boundary_check(direction: int):
            def is_boundary(line_number: Column, index: Column) -> Column:
                return coalesce(
                    F.abs(get(keyword_indices, index + direction) - line_number)
                    > max_step,
                    lit(True),
                )

            return is_boundary

        def get_span_text(first: Column, last: Column) -> Column:
            # Multi-line spans include one extra line, where a wrapped sentence may end.
            return array_join(
                F.slice(lines, first + 1, last - first + 1 + min(max_step, 1)), "\n"
            )

        return zip_with(
            F.filter(keyword_indices, make_boundary_check(-1)),
            F.filter(keyword_indices, make_boundary_check(1)),
            get_span_text,
        )

    keyword_indices = array_compact(
        transform(
            lines, lambda line, index: when(line.rlike(_LICENCE_KEYWORD_PATTERN), index)
        )
    )
    return let(
        keyword_indices,
        lambda indices: concat(
            *(extract_spans(indices, max_step) for max_step in _LINE_STEPS)
        ),
    )


def _tokenize_notice(notice: Column) -> Column:
    """Extract lowercase words and versions, normalising spelling and dropping copyright holders."""
    cleaned = regexp_replace(
        lower(notice), rf"{_COPYRIGHT_HOLDER_PATTERN}|(?<=\d)\.0\b", " "
    )
    return regexp_extract_all(
        replace(cleaned, lit("licenc"), lit("licens")), lit(_TERM_PATTERN), 0
    )


def _build_match_struct(licence: Column, similarity: Column) -> Column:
    """Build a match struct, ranked so that better matches sort first."""
    rank = (
        when(licence == UNKNOWN, 2)
        .when(licence == ALL_RIGHTS_RESERVED, 1)
        .otherwise(-similarity)
    )
    return struct(
        rank.alias("rank"), licence.alias("licence"), similarity.alias("similarity")
    )


def _find_best_matches(
    notices: DataFrame, templates: Sequence[tuple[str, str]], min_similarity: float
) -> DataFrame:
    """Return the best template `match` for each distinct `notice`, omitting unmatched notices.

    Document frequencies are computed over the templates and all distinct notices. Each term of a
    notice joins to at most one row per template.
    """
    licences, texts = ([template[index] for template in templates] for index in (0, 1))
    template_terms = notices.sparkSession.createDataFrame(
        pa.table(
            {
                "licence": pa.array(licences, pa.string()),
                "text": pa.array(texts, pa.string()),
            }
        )
    ).select(
        "licence",
        xxhash64("licence", "text").alias("notice"),
        _tokenize_notice(col("text")),
    )
    corpus = (
        template_terms.toDF("licence", "notice", "terms")
        .distinct()
        .unionByName(notices, True)
    )
    term_counts = materialize(
        corpus.select("licence", "notice", explode("terms").alias("term"))
        .groupBy("licence", "notice", "term")
        .count()
    )
    idf = log1p((len(templates) + notices.count()) / count("*")).alias("idf")
    tf_idf = (1 + log("count")) * col("idf")
    l2_norm = sqrt(F.sum(tf_idf * tf_idf).over(Window.partitionBy("notice")))
    vectors = materialize(
        join_skewed(term_counts, term_counts.groupBy("term").agg(idf), ["term"]).select(
            "licence", "notice", "term", (tf_idf / l2_norm).alias("weight")
        )
    )
    postings = vectors.where("licence IS NOT NULL").toDF(
        "licence", "template", "term", "other"
    )
    return (
        vectors.where("licence IS NULL")
        .drop("licence")
        .join(postings, "term")
        .groupBy("notice", "template", "licence")
        .agg(F.round(F.sum(col("weight") * col("other")), 6).alias("similarity"))
        .where(col("similarity") >= min_similarity)
        .groupBy("notice")
        .agg(
            F.min(_build_match_struct(col("licence"), col("similarity"))).alias("match")
        )
    )


def _resolve_directory_licences(files: DataFrame) -> DataFrame:
    """Return, as `above`, the nearest licence file's match in each `directory` or its ancestors."""
    licence_files_by_dir = files.where("is_licence_file").groupBy(
        col("directory").alias("ancestor")
    )
    ancestors = (
        files.select("directory")
        .distinct()
        .withColumn("depth", explode(sequence(lit(0), array_size("directory"))))
        .withColumn("ancestor", F.slice("directory", 1, col("depth")))
    )
    return (
        join_skewed(
            ancestors,
            licence_files_by_dir.agg(F.min("match").alias("match")),
            ["ancestor"],
        )
        .groupBy("directory")
        .agg(max_by("match", "depth").alias("above"))
    )
