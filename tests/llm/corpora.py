"""Small synthetic corpora with injected duplicates and edge-case rows."""

import random

DOCS_SCHEMA = "doc_id long, text string"


def words(
    seed: int, count: int, alphabet: str = "abcdefghijklmnopqrstuvwxyzé"
) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 10))) for _ in range(count)]


def generate_text(
    seed: int, count: int, alphabet: str = "abcdefghijklmnopqrstuvwxyzé"
) -> str:
    return " ".join(words(seed, count, alphabet))


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    tokens = text.split(" ")
    for pos, word in zip(
        random.Random(seed).sample(range(len(tokens)), num_edits),
        words(-seed, num_edits),
    ):
        tokens[pos] = f"{word}{seed}"
    return " ".join(tokens)


def make_docs_with_duplicates() -> list[tuple[int | None, str | None]]:
    """Build rows with exact and near duplicates, a shared passage, periodic text, and edge-case IDs and texts."""
    base = generate_text(1, 300)
    passage = generate_text(2, 60)
    texts = [
        *(
            base,
            base,
            apply_random_edits(base, 3, 4),
            apply_random_edits(base, 4, 25),
            base.replace(" ", " \t\n"),
        ),
        *(
            f"{generate_text(100 + n, n % 17)} {passage} {generate_text(200 + n, n % 5)}"
            for n in range(60)
        ),
        *(
            f"{generate_text(5, 50)} and again {generate_text(5, 50)}",
            "ha " * 400,
            "ha " * 13,
            "x" * 201,
            "y" * 200,
        ),
        *(
            "é" + "ü" * 99 + "é",
            "©" + "ü" * 99 + "è",
            "\0" * 150,
            "\0" * 199,
            generate_text(6, 12),
            generate_text(6, 12),
        ),
        *(
            None,
            "",
            " \n ",
            "one",
            f"{generate_text(7, 40_000)} {base[:700]}",
            generate_text(7, 40_000)[220_000:],
        ),
    ]
    rows = list(enumerate(texts, -2))
    edge_case_rows = [
        (None, base),
        (None, generate_text(8, 50)),
        (900, generate_text(9, 50)),
        (900, generate_text(9, 50)),
    ]
    return [*rows, *edge_case_rows, (901, generate_text(10, 50)), (901, passage)]


def collect_sorted_rows(df, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, converting span arrays to lists of tuples."""

    def normalize(value):
        if isinstance(value, list):
            return [tuple(item) if isinstance(item, tuple) else item for item in value]
        return bytes(value) if isinstance(value, bytearray) else value

    return in_order(tuple(map(normalize, row)) for row in df.select(*columns).collect())


def in_order(rows) -> list[tuple]:
    return sorted(rows, key=repr)


def find_contiguous_runs(positions: set[int]) -> list[tuple[int, int]]:
    """Return the maximal runs of consecutive positions as half-open intervals."""
    starts = sorted(pos for pos in positions if pos - 1 not in positions)
    return list(
        zip(starts, sorted(pos + 1 for pos in positions if pos + 1 not in positions))
    )


def label_connected_components(num_nodes: int, edges) -> list[int]:
    """Label each node with the smallest node ID in its connected component."""
    labels = list(range(num_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels
