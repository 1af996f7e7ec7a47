"""Tests for language identification and benchmark decontamination."""

import random
import re
import string

import pytest

from sitelens.llm.decontamination import find_contamination
from sitelens.llm.language_id import identify_languages, train_dictionaries
from tests.llm.corpora import (
    DOCS_SCHEMA,
    collect_sorted_rows,
    in_order,
    generate_text,
    find_contiguous_runs,
    words,
)

LABELLED_DOCS_SCHEMA = f"{DOCS_SCHEMA}, lang string"
ITEMS_SCHEMA = "item_id long, text string"
# Synthetic languages, each with a 500-word vocabulary drawn from its own alphabet.
ALPHABET_BY_LANG = {"aa": "aeklmno", "bb": "aibdgru", "cc": "eostvzé"}

_WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_language_text(seed, count, lang):
    return " ".join(
        random.Random(seed).choices(words(0, 500, ALPHABET_BY_LANG[lang]), k=count)
    )


def expected_contamination(rows, items):
    ngram_index = {}
    for item_id, text in items:
        tokens = _WORD_PATTERN.findall((text or "").translate(_ASCII_LOWERCASE_TABLE))
        for pos in range(max(len(tokens) - 12, bool(tokens))):
            ngram_index.setdefault(tuple(tokens[pos : pos + 13]), set()).add(item_id)
    for doc_id, text in rows:
        matches = list(
            _WORD_PATTERN.finditer((text or "").translate(_ASCII_LOWERCASE_TABLE))
        )
        tokens, hit_positions, matched_ids = (
            [match[0] for match in matches],
            set(),
            set(),
        )
        for length in set(map(len, ngram_index)):
            for pos in range(len(tokens) - length + 1):
                if item_ids := ngram_index.get(tuple(tokens[pos : pos + length])):
                    hit_positions |= set(range(pos, pos + length))
                    matched_ids |= item_ids - {None}
        spans = [
            (matches[start].start(), matches[end - 1].end())
            for start, end in find_contiguous_runs(hit_positions)
        ]
        contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(tokens)
        yield doc_id, len(tokens), len(hit_positions), spans, sorted(
            map(str, matched_ids)
        ), contaminated


@pytest.fixture(scope="module")
def dictionaries(spark):
    rows = [
        (n, generate_language_text(n, 150, lang), lang)
        for n in range(40)
        for lang in ALPHABET_BY_LANG
    ]
    edge_case_rows = [
        (None, None, "aa"),
        (1, "123", "dd"),
        (2, "unlabelled", None),
        *[(3, "dig", "bb")] * 50,
    ]
    return train_dictionaries(
        spark.createDataFrame([*rows, *edge_case_rows], LABELLED_DOCS_SCHEMA),
        sample_docs=30,
    )


def test_identifies_language_of_unseen_texts(spark, dictionaries):
    rows = [
        (n, generate_language_text(n, n, lang).upper(), lang)
        for n in (50, 90, 30_000)
        for lang in ALPHABET_BY_LANG
    ]
    result = identify_languages(
        spark.createDataFrame(rows, LABELLED_DOCS_SCHEMA), dictionaries
    ).collect()
    assert all(
        row.lang_pred == row.lang and 0 < row.score < 1 and not row.rejected
        for row in result
    )


def test_prediction_uses_full_text_not_prefix(spark, dictionaries):
    text = f"{generate_language_text(77, 2000, 'aa')} {generate_language_text(78, 8000, 'cc')}"
    docs = spark.createDataFrame([(1, text)], DOCS_SCHEMA)
    assert identify_languages(docs, dictionaries).first().lang_pred == "cc"


def test_rejects_texts_with_no_letters_or_low_margin(spark, dictionaries):
    texts = [None, "", "12 + 3 = ½ …", generate_text(1, 100, "абвгдежз")]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS_SCHEMA)
    result = identify_languages(
        docs.selectExpr("*", "7 AS prediction", "'x' AS score"), dictionaries
    )
    assert collect_sorted_rows(
        result, "doc_id", "lang_pred", "rejected", "prediction"
    ) == [
        *((n, "und", True, 7) for n in range(3)),
        (3, "bb", True, 7),
    ]


@pytest.mark.parametrize("distinct", [5, 300])
def test_duplicates_do_not_shrink_dictionary(spark, distinct):
    rows = [(n, generate_language_text(n, 150, "aa"), "aa") for n in range(distinct)]
    baseline, with_duplicates = (
        train_dictionaries(
            spark.createDataFrame(corpus, LABELLED_DOCS_SCHEMA),
            sample_docs=20,
            dictionary_bytes=4000,
        )
        for corpus in (rows, rows + rows[:1] * 5000)
    )
    assert with_duplicates == baseline and len(baseline["aa"]) > 3500


@pytest.mark.parametrize("max_languages", [1, 2])
def test_multi_pass_training_and_scoring_match_single_pass(spark, max_languages):
    rows = [
        (n, generate_language_text(n, 150, lang), lang)
        for n in range(10)
        for lang in ALPHABET_BY_LANG
    ]
    rows += [(10, None, "aa"), (11, generate_text(1, 100, "абвгдежз"), None)]
    docs = spark.createDataFrame(rows, LABELLED_DOCS_SCHEMA)
    model = train_dictionaries(docs, max_languages=max_languages)
    assert list(model) == list(ALPHABET_BY_LANG) and model == train_dictionaries(docs)
    multi_pass = identify_languages(docs, model, max_languages=max_languages)
    columns = multi_pass.columns
    assert collect_sorted_rows(multi_pass, *columns) == collect_sorted_rows(
        identify_languages(docs, model), *columns
    )


def test_model_respects_size_limit_and_handles_empty_input(spark):
    docs = spark.createDataFrame(
        [(n, generate_text(n, 300), f"l{n % 20}") for n in range(100)],
        LABELLED_DOCS_SCHEMA,
    )
    model = train_dictionaries(docs, model_bytes=10_000)
    assert len(model) == 20 and sum(map(len, model.values())) <= 10_000
    assert train_dictionaries(docs.limit(0)) == {}
    assert {row.lang_pred for row in identify_languages(docs, {}).collect()} == {"und"}


@pytest.mark.parametrize("automaton_bytes", [1 << 20, 300])
def test_finds_benchmark_ngrams_with_original_text_offsets(spark, automaton_bytes):
    question = words(1, 40)
    other_item = generate_text(2, 13)
    items = [
        (10, " ".join(question)),
        (9, " ".join(question[5:25])),
        (3, other_item),
        (3, "Short one!"),
    ]
    items += [
        (None, "no id"),
        (4, None),
        (5, "?!"),
        (6, "É"),
        (7, "ha ha"),
        (7, "ha ha"),
    ]
    texts = [
        f"« é€ » {', '.join(question[:30])}. Then SHORT\n\n--ONE; no_id",
        " ".join(question[:12]),
        f"{generate_text(3, 247)} {other_item}",
        f"{generate_text(3, 248)} {other_item}",
        f"x{other_item}",
        f"{generate_text(4, 50_000)} {other_item} é É",
        *("ha ha ha, ho ha ha", "short ones", "", None),
    ]
    rows = [*enumerate(texts), (None, other_item), (0, other_item), (0, other_item)]
    docs = spark.createDataFrame(rows, DOCS_SCHEMA).selectExpr(
        "*", "1 AS hits", "2 AS n_hit"
    )
    result = find_contamination(
        docs,
        spark.createDataFrame(items, ITEMS_SCHEMA),
        automaton_bytes=automaton_bytes,
    )
    columns = ("doc_id", "n_words", "n_hit", "spans", "items", "contaminated")
    assert collect_sorted_rows(result.filter("hits = 1"), *columns) == in_order(
        expected_contamination(rows, items)
    )


def test_questions_and_answers_are_separate_patterns(spark):
    items = spark.createDataFrame(
        [("q", "why so", "just because")], "item_id string, q string, a string"
    )
    docs = spark.createDataFrame([(1, "Just because."), (2, "so just")], DOCS_SCHEMA)
    assert collect_sorted_rows(
        find_contamination(docs, items, ("q", "a")), "doc_id", "items"
    ) == [(1, ["q"]), (2, [])]
    assert (
        collect_sorted_rows(
            find_contamination(docs, items.limit(0), ("q",)), "n_words", "n_hit"
        )
        == [(2, 0)] * 2
    )
    assert find_contamination(docs.limit(0), items, ("q",)).collect() == []


def test_matches_brute_force_on_dense_near_misses(spark):
    """A three-word vocabulary makes n-grams repeat often; 300 one-word items share the same 64-symbol alphabet."""
    rng = random.Random(0)

    def random_text(count):
        return " ".join(rng.choices(["a", "b", "c"], k=count))

    items = [(n % 50, random_text(rng.randint(7, 40))) for n in range(200)] + list(
        enumerate(words(5, 300))
    )
    rows = list(
        enumerate(
            [
                *(random_text(rng.randrange(60)) for _ in range(300)),
                random_text(9000),
                generate_text(6, 900),
            ]
        )
    )
    result = find_contamination(
        spark.createDataFrame(rows, DOCS_SCHEMA),
        spark.createDataFrame(items, ITEMS_SCHEMA),
    )
    columns = ("doc_id", "n_words", "n_hit", "spans", "items", "contaminated")
    assert collect_sorted_rows(result, *columns) == in_order(
        expected_contamination(rows, items)
    )


def test_ngrams_match_throughout_long_document_but_not_across_documents(spark):
    question = words(1, 13)
    texts = [
        " ".join(question[:9]),
        " ".join(question[9:]),
        " ".join([*question, "and"] * 12_000),
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS_SCHEMA).coalesce(1)
    result = find_contamination(
        docs, spark.createDataFrame([(1, " ".join(question))], ITEMS_SCHEMA)
    )
    assert collect_sorted_rows(result, "doc_id", "n_hit") == [
        (0, 0),
        (1, 0),
        (2, 13 * 12_000),
    ]
