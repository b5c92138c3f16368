"""Small test corpora and brute-force reference implementations. All texts here are synthetic."""

import itertools
import random

# Column names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    "pool",
    "node",
    "size",
    "score",
    "ids",
    "kind",
    "group",
    "found",
    "text_hash",
    "part",
)

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, ids=None, sources=None):
    """Build a multi-partition documents DataFrame with extra columns to test name collisions."""
    ids = range(len(texts)) if ids is None else ids
    sources = ["web"] * len(texts) if sources is None else sources
    rows = [
        (doc_id, text, None, source, None if text is None else len(text))
        for doc_id, text, source in zip(ids, texts, sources, strict=True)
    ]
    return with_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA).coalesce(3)
    )


def with_conflicting_columns(df):
    extra_columns = [
        f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS if name not in df.columns
    ]
    return df.selectExpr("*", *extra_columns)


def generate_text(seed, num_words):
    """Generate a text of random synthetic words mixed with English stop words."""
    rng = random.Random(seed)
    return " ".join(
        (
            rng.choice(["the", "of", "and"])
            if rng.random() < 0.3
            else f"w{rng.randrange(5000)}"
        )
        for _ in range(num_words)
    )


def mutate_text(text, seed, num_edits):
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
    return " ".join(words[: len(words) - rng.randrange(3 * num_edits + 1)])


def make_near_duplicate_texts():
    """Build texts with similarities on both sides of any threshold.

    Includes exact duplicates, near duplicates, a chain of overlapping texts and a shared passage.
    """
    passage = generate_text(0, 60)
    chain_words = generate_text(1, 400).split()
    texts = [mutate_text(generate_text(2, 120), seed, seed % 6) for seed in range(60)]
    texts += [
        mutate_text(generate_text(3 + seed // 3, 20 + 9 * (seed // 3)), seed, seed % 3)
        for seed in range(45)
    ]
    texts += [f"{passage} {generate_text(100 + seed, seed)}" for seed in range(30)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    random.Random(0).shuffle(texts)
    return texts


def compute_degrees_and_components(num_nodes, are_linked):
    """Return each node's degree and the smallest node id in its connected component."""
    degrees, components = [0] * num_nodes, list(range(num_nodes))
    for i, j in itertools.combinations(range(num_nodes), 2):
        if are_linked(i, j):
            degrees[i], degrees[j] = degrees[i] + 1, degrees[j] + 1
            low, high = sorted((components[i], components[j]))
            components = [low if label == high else label for label in components]
    return list(zip(degrees, components))
