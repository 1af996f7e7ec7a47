"""Detect the license of each file in a directory tree using only built-in DataFrame functions.

Passages are matched to templates by cosine similarity of sparse unigram and bigram TF-IDF vectors.
A file without its own notice inherits from the nearest ancestor directory with a license file.
"""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    expr,
    inline,
    left,
    length,
    lit,
    log,
    lower,
    max_by,
    md5,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    sqrt,
    struct,
    substring_index,
    transform,
    unhex,
    when,
    xxhash64,
)

from sitelens.llm.license_templates import TEMPLATES
from sitelens.plans.lineage import materialize

UNRECOGNISED = "NOASSERTION"

# Matches names such as LICENSE, LICENSE-MIT, COPYING.LESSER or licence.md, but not license.py.
_LICENCE_FILE = (
    r"(^|/)(?i:(un)?licen[cs]e|copying)([-_][^/.]*)?(\.[A-Z\d]+)*(\.txt|\.md|\.rst)?\z"
)
_WORD = r"\d+(\.\d+){1,3}|[\p{L}\p{N}]+"
_BLANK_LINE = r"\n[ \t\r]*\n"
# A line containing only comment markers separates paragraphs within a comment.
_WORDLESS_LINE = r"\n[^\p{L}\p{N}\n]*\n"
_GAP = r"[^\p{L}\p{N}]+"
_REST_OF_SENTENCE = rf".*?(\.(?![\p{{L}}\p{{N}}])|(?={_WORDLESS_LINE})|\z)"
# Most licenses share a disclaimer that would outweigh their distinguishing terms: a warranty sentence,
# often followed by a liability sentence. Both may name the owner and may be line-wrapped in a comment.
_DISCLAIMER = (
    r"(?is)(?<![\p{L}\p{N}])(the|this) software is provided( by\b.{0,200}?)? as is\b"
    rf"{_REST_OF_SENTENCE}( in no event\b.{{0,200}}?\bliable\b{_REST_OF_SENTENCE})?"
).replace(" ", _GAP)
# Tolerance larger than any rounding error in a score.
_ROUNDING = 1e-6
_COUNTED_SHARE = 0.05


def _words(text: str) -> Column:
    return regexp_extract_all(lower(text), lit(_WORD), 0)


def _term_weights(texts: DataFrame, *keys: str) -> DataFrame:
    """Return ``*keys, term, tf`` with log-scaled frequencies for the unigrams and bigrams in ``text``."""
    words = texts.select(*keys, _words("text").alias("words"))
    bigrams = "transform(slice(words, 2, size(words)), (word, at) -> concat(words[at], ' ', word))"
    terms = words.selectExpr(*keys, f"explode(concat(words, {bigrams})) AS term")
    return terms.groupBy(*keys, "term").agg(expr("1 + ln(count(*)) AS tf"))


def _build_vocabulary(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Build a ``term, idf, postings`` inverted index of the templates, with L2-normalized weights."""
    template_structs = [
        struct(
            lit(index).alias("number"),
            lit(spdx).alias("license"),
            lit(text).alias("text"),
        )
        for index, (spdx, text) in enumerate(templates)
    ]
    templates_df = spark.range(1, numPartitions=1).select(
        inline(array(*template_structs))
    )
    license_count = size(
        collect_set("template.license").over(Window.partitionBy("term"))
    )
    weight = col("tf") * col("idf")
    return (
        _term_weights(
            templates_df.withColumn("template", struct("license", "number")), "template"
        )
        .withColumn("idf", 1 + log((1 + len(dict(templates))) / (1 + license_count)))
        .withColumn(
            "weight",
            weight / sqrt(F.sum(weight**2).over(Window.partitionBy("template"))),
        )
        .groupBy("term", "idf")
        .agg(collect_list(struct("template", "weight")).alias("postings"))
    )


def _sample_word_counts(files: DataFrame, vocabulary: DataFrame) -> Counter[str]:
    """Count template words in a sample of the files. The counts affect only performance, not results."""
    words = files.sample(_COUNTED_SHARE, seed=0).select(
        explode(_words("text")).alias("term")
    )
    return Counter(
        dict(
            words.join(broadcast(vocabulary), "term").groupBy("term").count().collect()
        )
    )


def _cues(
    vocabulary: DataFrame, word_counts: Counter[str], min_score: float
) -> list[str]:
    """Select prefilter keywords. A passage needs at least one to reach ``min_score`` with any template.

    Cosine similarity is bounded by the norm of the template's unit vector restricted to shared terms, so
    keywords are taken from each template until the remaining norm is below ``min_score``. Any order is
    correct; terms with the rarest, then longest, word are preferred so that few passages need scoring.
    """

    def sort_key(term: str) -> tuple:
        words = term.split(" ")
        return (
            min((word_counts[word], -len(word), word) for word in words),
            -len(words),
            term,
        )

    vectors = defaultdict(dict)
    for term, postings in vocabulary.select("term", "postings").collect():
        for template, weight in postings:
            vectors[template][term] = weight
    keywords = set()
    for _, weights in sorted(vectors.items()):
        remaining = sorted(weights.keys() - keywords, key=sort_key, reverse=True)
        while (
            remaining
            and math.hypot(*map(weights.get, remaining)) >= min_score - _ROUNDING
        ):
            keywords.add(remaining.pop())
    return sorted(
        keyword
        for keyword in keywords
        if " " not in keyword or keywords.isdisjoint(keyword.split(" "))
    )


def _has_keyword(keywords: list[str]) -> Column:
    """Match every ``text`` that contains a keyword. Filtering out other words never splits a keyword bigram."""
    keyword_tokens = sorted(
        {word for keyword in keywords for word in keyword.split(" ")}
    )
    words = array_join(
        F.filter(_words("text"), lambda word: word.isin(keyword_tokens)), " "
    )
    return concat(lit(" "), words, lit(" ")).rlike(
        f" (?:{'|'.join(map(re.escape, keywords))}) "
    )


def _extract_passages(files: DataFrame, keywords: list[str]) -> DataFrame:
    """Return ``file, text, passage`` for lines, paragraphs, comments and whole license files with a keyword."""
    text = col("text")
    passages = concat(
        *(split(text, delimiter) for delimiter in (_BLANK_LINE, _WORDLESS_LINE, r"\n"))
    )
    passages = array_append(passages, when(col("is_licence_file"), text))
    has_keyword = _has_keyword(keywords)
    return (
        files.filter(has_keyword)
        .select("file", explode(array_distinct(array_compact(passages))).alias("text"))
        .filter(has_keyword)
        .withColumn("passage", unhex(md5(text)))
    )


def _match_templates(passages: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return each passage's best match as ``passage, license, score, evidence``.

    Out-of-vocabulary terms get the minimum IDF. A disclaimer may be part of a notice, so passages are
    scored with and without it and the higher score is used.
    """
    texts = array_distinct(array("text", regexp_replace("text", _DISCLAIMER, " ")))
    # Every grouping key below starts with the passage, so this partitioning is reused and terms are not shuffled.
    unique_passages = passages.select("passage", "text").dropDuplicates(["passage"])
    variants = unique_passages.select(
        "passage", posexplode(texts).alias("reading", "text")
    )
    # Safe to broadcast: the vocabulary is no larger than the template list already on the driver.
    terms = _term_weights(variants, "passage", "reading").join(
        broadcast(vocabulary), "term", "left"
    )
    # Out-of-vocabulary terms only contribute to the norm, so aggregate them into one row.
    known_term = when(col("idf").isNotNull(), col("term")).alias("term")
    norm = sqrt(
        F.sum(col("amount") ** 2).over(Window.partitionBy("passage", "reading"))
    )
    return (
        terms.groupBy("passage", "reading", known_term)
        .agg(expr("sqrt(sum(pow(tf * coalesce(idf, 1), 2))) AS amount"))
        .withColumn("norm", norm)
        .join(broadcast(vocabulary), "term")
        .selectExpr("passage", "reading", "norm", "amount", "inline(postings)")
        .groupBy("passage", "reading", "norm", "template")
        .agg(expr("round(sum(amount * weight) / norm, 9) AS score"))
        .groupBy("passage")
        .agg(expr("max(struct(score, template.license, norm)) AS best"))
        .selectExpr(
            "passage",
            "best.license",
            "best.score",
            "round(best.score * best.norm, 6) AS evidence",
        )
    )


def _parent_directory(path: Column) -> Column:
    """Return the path up to and including the last slash, or an empty string for top-level files."""
    return left(path, length(path) - length(substring_index(path, "/", -1)))


def _find_inherited_licenses(files: DataFrame) -> DataFrame:
    """Return ``directory, inherited`` with the nearest license file in each directory or its ancestors."""
    declared_licenses = (
        files.filter("is_licence_file")
        .groupBy(col("directory").alias("ancestor"))
        .agg(expr("min_by(own, struct(-coalesce(own.score, 0), path)) AS inherited"))
    )
    segments = split("directory", "(?<=/)")
    ancestors = transform(
        segments, lambda _, depth: array_join(F.slice(segments, 1, depth), "")
    )
    return (
        files.select("directory")
        .distinct()
        .withColumn("ancestor", explode(ancestors))
        .join(materialize(declared_licenses), "ancestor")
        .groupBy("directory")
        .agg(max_by("inherited", length("ancestor")).alias("inherited"))
    )


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_score: float = 0.75,
) -> DataFrame:
    """Return ``doc_id, path, license, score, origin, declared_in`` for each ``doc_id, path, text`` row.

    ``templates`` contains (license, text) pairs; terms used by fewer licenses get higher weights. The
    full text is searched for notices, not just the header. Among notices with cosine similarity of at
    least ``min_score``, the one with the highest matched weight is selected, so a full grant clause
    outranks a preceding "All rights reserved" line. ``origin`` gives the source of the license:

    - ``header``: a notice in the file itself;
    - ``licence_file``: the file is a license file, such as ``LICENSE`` or ``COPYING.txt``. If no template
      matches, it declares ``NOASSERTION`` so that its directory does not inherit an ancestor's license;
    - ``inherited``: the license file at ``declared_in``. If a directory has several, the best match
      is used, with ties broken by path;
    - ``none``: no license was found, and the other result columns are null.

    Null texts have no notice and null paths inherit no license. Duplicate rows get identical results.
    Empty input returns no rows.
    """
    path = col("path")
    files = files.select(
        "doc_id",
        "path",
        "text",
        struct(path, xxhash64("text").alias("version")).alias("file"),
        coalesce(path.rlike(_LICENCE_FILE), lit(False)).alias("is_licence_file"),
    )
    vocabulary = materialize(_build_vocabulary(files.sparkSession, templates))
    keywords = _cues(vocabulary, _sample_word_counts(files, vocabulary), min_score)
    passages = materialize(_extract_passages(files, keywords))
    matches = _match_templates(passages, vocabulary)
    notices = (
        passages.join(materialize(matches.filter(col("score") >= min_score)), "passage")
        .groupBy("file")
        .agg(expr("max(struct(evidence, score, license)) AS notice"))
    )
    declared_license = struct(
        coalesce("notice.license", lit(UNRECOGNISED)).alias("license"),
        "notice.score",
        path.alias("declared_in"),
    )
    files = materialize(
        files.join(notices, "file", "left").select(
            "doc_id",
            "path",
            "is_licence_file",
            _parent_directory(path).alias("directory"),
            when(expr("is_licence_file OR notice IS NOT NULL"), declared_license).alias(
                "own"
            ),
        )
    )
    origin = (
        when(col("is_licence_file"), "licence_file")
        .when(col("own").isNotNull(), "header")
        .when(col("inherited").isNotNull(), "inherited")
        .otherwise("none")
    )
    return (
        files.join(materialize(_find_inherited_licenses(files)), "directory", "left")
        .withColumn("found", coalesce("own", "inherited"))
        .select(
            "doc_id",
            "path",
            "found.license",
            "found.score",
            origin.alias("origin"),
            "found.declared_in",
        )
    )
