"""Helpers for building small synthetic test corpora."""

from random import Random

import pyarrow.parquet as pq

from tests.support.compare import rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "aa": ["th", "er", "on", "ing", "sh", "wh", "ly", "ed"],
    "bb": ["eau", "oi", "que", "é", "ier", "ç", "aux", "ment"],
    "cc": ["sch", "ung", "ü", "keit", "ver", "ß", "ach", "zu"],
}
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "ordinal",
    "variant",
    "node",
    "kept",
    "score",
    "spans",
    "rank",
    "draw",
    "serial",
    "count",
    "length",
    "key",
    "copy",
    "others",
    "position",
    "part",
    "message",
    "seq",
    "event",
    "a.b",
)


def generate_words(num_words, seed, language="aa"):
    rng = Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 5)))
        for _ in range(num_words)
    ]


def generate_text(num_words, seed, language="aa"):
    return " ".join(generate_words(num_words, seed, language))


def replace_random_words(text, num_edits, seed):
    """Replace `num_edits` randomly chosen words with random tokens."""
    rng, words = Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"x{rng.getrandbits(40):x}"
    return " ".join(words)


def with_conflicting_columns(df):
    return df.selectExpr(
        "*",
        *(
            f"'extra' AS `{name}`"
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def documents(spark, texts, lang="aa"):
    """Build a DataFrame from (doc_id, text) pairs, adding columns that collide with the operators' internal names."""
    records = [(doc_id, text, lang, None, None) for doc_id, text in texts]
    return with_conflicting_columns(spark.createDataFrame(records, DOCUMENTS_SCHEMA))


def make_edge_case_texts(first_id=10_000):
    """Return rows covering null, empty and very long texts, null ids, a duplicate row and an id with two texts."""
    duplicate_text = generate_text(40, "twice")
    texts = [
        None,
        "",
        " \t\n",
        "1234 !!!",
        "😀 é 日本語 " * 12,
        generate_text(60_000, "long"),
        duplicate_text,
    ]
    records = list(enumerate(texts, first_id))
    return [
        *records,
        records[-1],
        (records[-1][0], generate_text(40, "other")),
        (None, duplicate_text),
        (None, None),
    ]


def stored(data_dir, table_name, *columns):
    return [
        tuple(row.values())
        for row in rows(
            pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
        )
    ]


def collect_tuples(df, *columns):
    """Collect rows as tuples, in no guaranteed order."""
    return [tuple(row[name] for name in columns or row) for row in rows(df)]


def compute_component_ids(ids, edges):
    """Return the minimum id in each row's connected component, or None if all of its ids are null."""
    parent = list(range(len(ids)))

    def find_root(node):
        while parent[node] != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for a, b in edges:
        parent[find_root(a)] = find_root(b)
    min_id_by_root = {}
    for node in sorted(
        (node for node in range(len(ids)) if ids[node] is not None), key=ids.__getitem__
    ):
        min_id_by_root.setdefault(find_root(node), ids[node])
    return [min_id_by_root.get(find_root(node)) for node in range(len(ids))]
