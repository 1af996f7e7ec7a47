"""Test that top-k results match a brute-force count and avoid shuffling the long tail."""

import random
from collections import Counter
from itertools import pairwise

import pytest

from sitelens.jobs.corpus_report import report_top_counts
from sitelens.operators import corpus
from sitelens.plans import counting
from tests.support import rows, table

# Synthetic data: five frequent bigrams and 60,000 that occur once.
LONG_TAIL_TEXTS = ["of the rest of it all"] * 200 + [
    f"rare{i} pair" for i in range(60_000)
]


def make_lines_df(spark, texts: list[tuple[str | None, str | None]]):
    documents = [(1, text, lang) for lang, text in texts]
    return corpus.split_lines(table(spark, "documents", documents), "text")


def expected_top_k(texts: list[tuple[str | None, str | None]], k: int) -> Counter:
    top_k = Counter()
    for lang in {lang for lang, _ in texts}:
        tokenized_lines = [
            (text or "").split() for text_lang, text in texts if text_lang == lang
        ]
        counts = Counter(
            " ".join(bigram) for line in tokenized_lines for bigram in pairwise(line)
        )
        ranked = sorted(counts.items(), key=lambda entry: (-entry[1], entry[0]))[:k]
        top_k.update((lang, rank, *entry) for rank, entry in enumerate(ranked, 1))
    return top_k


@pytest.fixture
def mixed_texts():
    """Return synthetic texts with skewed, uniform, tied, tiny and empty language groups, plus nulls and duplicates."""
    rng = random.Random(3)
    skewed = [
        " ".join(f"w{int(rng.paretovariate(0.7))}" for _ in range(20))
        for _ in range(100)
    ]
    uniform = [" ".join(f"w{rng.randrange(40)}" for _ in range(20)) for _ in range(100)]
    texts_by_lang = {
        "steep": skewed,
        "flat": uniform,
        "tied": [f"w{i} é" for i in range(300)] * 2,
        "tiny": ["a b c", "a b c", None],
        "none": [None, "", "word"],
        "": skewed[:10],
        None: uniform[:30] + [None],
    }
    return [(lang, text) for lang, texts in texts_by_lang.items() for text in texts]


@pytest.mark.parametrize(
    "buckets, k", [(counting.BUCKETS, 5), (256, 5), (64, 1), (2, 5), (64, 0)]
)
def test_top_bigrams_are_exact_despite_bucket_collisions(
    spark, monkeypatch, mixed_texts, buckets, k
):
    monkeypatch.setattr(counting, "BUCKETS", buckets)
    result = corpus.top_bigrams(make_lines_df(spark, mixed_texts), "lang", k=k)
    assert Counter(rows(result)) == expected_top_k(mixed_texts, k)


def test_frequent_bigram_in_own_bucket_outranks_rare_bigrams_in_larger_bucket(
    spark, monkeypatch
):
    monkeypatch.setattr(counting, "BUCKETS", 2)
    bigrams_df = spark.range(200).selectExpr("concat('w', id, ' x') AS pair")
    bucketed_bigrams = rows(bigrams_df.selectExpr("pmod(hash(pair), 2)", "pair"))
    frequent_bigram = bucketed_bigrams[0][1]
    texts = [("en", frequent_bigram)] * 3 + [
        ("en", bigram) for bucket, bigram in bucketed_bigrams if bucket == 1
    ]
    assert rows(corpus.top_bigrams(make_lines_df(spark, texts), "lang", k=1)) == [
        ("en", 1, frequent_bigram, 3)
    ]


def test_top_bigrams_are_exact_when_buckets_exceed_broadcast_limit(
    spark, monkeypatch, mixed_texts
):
    monkeypatch.setattr(counting, "MAX_BROADCAST_ROWS", 10)
    monkeypatch.setattr(counting.F, "broadcast", None)
    result = corpus.top_bigrams(make_lines_df(spark, mixed_texts), "lang")
    assert Counter(rows(result)) == expected_top_k(mixed_texts, 5)


def test_rare_bigrams_per_language_are_not_retained_or_shuffled(
    spark, shuffled_rows, monkeypatch
):
    monkeypatch.setattr(counting, "BUCKETS", 1024)
    lines = make_lines_df(spark, [("en", text) for text in LONG_TAIL_TEXTS]).coalesce(2)
    assert shuffled_rows(corpus.top_bigrams, lines, "lang") < 10_000


def test_rare_links_and_bigrams_in_page_files_are_not_shuffled(
    spark, shuffled_rows, monkeypatch, tmp_path
):
    monkeypatch.setattr(counting, "BUCKETS", 1024)
    links = [*"abcde" * 100, *range(20_000)]
    (tmp_path / "page.html").write_text(
        "\n".join([*LONG_TAIL_TEXTS, *(f'href="{link}"' for link in links)])
    )
    assert (
        shuffled_rows(
            report_top_counts, spark, f"{tmp_path}/*.html", str(tmp_path / "top")
        )
        < 10_000
    )
    assert (
        tmp_path / "top/incoming_links.txt"
    ).read_text() == f"{[(link, 100) for link in 'abcde']}\n"


@pytest.mark.parametrize(
    "pages, bigrams",
    [
        ([b""], []),
        ([b"", b"\n\none\n", b"A b\xffc", b"A b\xffc"], [("a b", 2), ("b c", 2)]),
    ],
)
def test_top_counts_handles_empty_malformed_and_duplicate_page_files(
    spark, tmp_path, pages, bigrams
):
    # The invalid UTF-8 byte is synthetic test data.
    for i, content in enumerate(pages):
        (tmp_path / f"{i}.html").write_bytes(content)
    result = report_top_counts(spark, f"{tmp_path}/*.html", str(tmp_path / "top"))
    assert rows(result) == [
        ("top_bigrams", rank, *entry) for rank, entry in enumerate(bigrams, 1)
    ]
    assert (tmp_path / "top/top_bigrams.txt").read_text() == f"{bigrams}\n"
    assert (tmp_path / "top/outgoing_links.txt").read_text() == "[]\n"
