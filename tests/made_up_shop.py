"""Small synthetic shop tables for the tests.

The data is skewed: one user and one item account for a third of the records. It includes many exact duplicates
and every kind of invalid record, and most values have no exact binary representation. Each table is a
directory of several Parquet files.
"""

import math
from datetime import date, datetime, timedelta

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

VEC = pa.list_(pa.float64())
ENTRIES = pa.list_(pa.struct([("col_id", pa.int64()), ("value", pa.float64())]))
ID = pa.int64()
LOAD_FIELDS = [("load_date", pa.date32()), ("written_at", pa.timestamp("us"))]
POSITION_FIELDS = [("folder", pa.string()), ("file_name", pa.string()), ("pos", ID)]
SCHEMAS = {
    "dense_rows": [("row_id", ID), ("vec", VEC), *LOAD_FIELDS],
    "response_rows": [("row_id", ID), ("vec", VEC), *LOAD_FIELDS],
    "sparse_rows": [("row_id", ID), ("size", ID), ("entries", ENTRIES), *LOAD_FIELDS],
    "item_tag_rows": [("row_id", ID), ("size", ID), ("entries", ENTRIES), *LOAD_FIELDS],
    "item_term_rows": [
        ("row_id", ID),
        ("size", ID),
        ("entries", ENTRIES),
        *LOAD_FIELDS,
    ],
    "user_item_cells": [
        ("row_id", ID),
        ("col_id", ID),
        ("value", pa.float64()),
        *LOAD_FIELDS,
    ],
    "row_labels": [("row_id", ID), ("label", pa.string())],
    "embeddings": [("vec_id", ID), ("embedding", pa.list_(pa.float32()))],
    "customer": [("c_custkey", ID)],
    "part": [("p_partkey", ID)],
    "orders": [("o_orderkey", ID), ("o_custkey", ID)],
    "lineitem": [("l_orderkey", ID), ("l_partkey", ID), ("l_quantity", pa.float64())],
    "weight_vectors": [*POSITION_FIELDS, ("name", pa.string()), ("vec", VEC)],
    "sparse_weights": [
        *POSITION_FIELDS,
        ("name", pa.string()),
        ("size", ID),
        ("entries", ENTRIES),
    ],
    "offset_vectors": [*POSITION_FIELDS, ("vec_key", pa.int32()), ("vec", VEC)],
    "shape_files": [*POSITION_FIELDS[:2], ("content", pa.string())],
}

USERS = [11, -5, -65537, 2**32 + 11, 2**53 + 1, 2**63 - 1, -(2**63), *range(100, 220)]
ITEMS = [7, -3, 10_000_000, *range(20, 60)]
CLASSES = ["books", "Books", "toys ", "a_b", "é", "～", "\U0001f4da"]


def write(output_dir, tables):
    for name, fields in SCHEMAS.items():
        schema = pa.schema(fields)
        (output_dir / f"{name}.parquet").mkdir()
        for part in range(3):
            rows = [
                dict(zip(schema.names, row)) for row in tables.get(name, [])[part::3]
            ]
            pq.write_table(
                pa.Table.from_pylist(rows, schema),
                output_dir / f"{name}.parquet" / f"part-{part}.parquet",
            )
    return str(output_dir)


def empty_tables():
    """Return only the side tables (weights, offsets and shapes), with no matrix records."""
    return _side_tables(np.random.default_rng(1))


def skewed_tables():
    rng = np.random.default_rng(0)

    def sample_skewed_id(ids):
        return ids[0] if rng.random() < 1 / 3 else ids[rng.integers(len(ids))]

    def simulate_loads(records):
        loaded_records = []
        for record in records:
            written_at = datetime(2024, 3, 1) + timedelta(
                hours=12 * int(rng.integers(8))
            )
            load_date = date(2024, 3, 2) + timedelta(days=int(rng.integers(4)))
            loaded_records.append(
                (*record, load_date, None if rng.random() < 0.1 else written_at)
            )
        return loaded_records + loaded_records[:1] * (len(loaded_records) // 4)

    def random_features():
        vec = rng.normal(size=24) * np.linspace(3, 0.3, 24)
        vec[19], vec[20], vec[21], vec[23] = 0.1, vec[0] + vec[1], 1e6 + vec[21], 0.0
        return vec.tolist()

    def random_responses():
        return (rng.normal(size=6) * (rng.random(6) < 0.6)).tolist()

    def random_amount():
        return float(rng.choice([-2, -0.5, 0, 0.5, 1, 2, 2, 3.5, 5]))

    def build_dense_table(count, make_vector, width):
        return simulate_loads(
            [
                (sample_skewed_id(USERS), vec)
                for vec in [
                    *(make_vector() for _ in range(count)),
                    *_edge_case_vectors(width),
                ]
            ]
        )

    def build_sparse_table(ids, count, width):
        vectors = [
            *((width, _random_entries(rng, width, 6)) for _ in range(count)),
            *_edge_case_entries(width),
        ]
        return simulate_loads([(sample_skewed_id(ids), *vector) for vector in vectors])

    edge_case_cells = [
        (None, 7, 1.0),
        (11, None, 1.0),
        (300, 7, None),
        (11, 7, math.nan),
        (11, 7, math.inf),
    ]
    zero_sum_cells = [(301, 61, 0.1), (301, 61, -0.1)]
    orthogonal_cells = [
        (302, 62, 3.0),
        (302, 63, 5.0),
        (303, 62, 15.0),
        (303, 63, -1.0),
    ]
    cells = [
        (sample_skewed_id(USERS), sample_skewed_id(ITEMS), random_amount())
        for _ in range(1500)
    ]
    line_items = [
        (sample_skewed_id(range(45)), sample_skewed_id(range(-2, 14)), random_amount())
        for _ in range(300)
    ]
    return {
        "dense_rows": build_dense_table(200, random_features, 24),
        "response_rows": build_dense_table(150, random_responses, 6),
        "sparse_rows": build_sparse_table(USERS, 200, 20000),
        "item_tag_rows": build_sparse_table(ITEMS, 50, 48),
        "user_item_cells": simulate_loads(
            [*cells, *edge_case_cells, *zero_sum_cells, *orthogonal_cells]
        ),
        "row_labels": [
            (user, [*CLASSES, "other", None][i % 9])
            for i, user in enumerate(USERS[:100])
        ],
        "embeddings": list(
            enumerate([*rng.normal(size=(20, 64)).tolist(), *_edge_case_vectors(64)])
        ),
        "customer": [(key,) for key in range(-1, 20)],
        "part": [(key,) for key in (-1, *range(10), 30)],
        "orders": [
            (key, None if key == 5 else sample_skewed_id(range(22)))
            for key in range(40)
        ],
        "lineitem": [*line_items, (1, None, 1.0), (1, 1, None), (1, 1, math.nan)],
        **_side_tables(rng),
        "item_term_rows": build_sparse_table(ITEMS, 50, 20000),
    }


def _edge_case_vectors(width):
    zeros = [0.0] * (width - 1)
    invalid = [
        None,
        [],
        zeros,
        [*zeros, 1.0, 1.0],
        [*zeros, None],
        [math.nan, *zeros[1:], None],
    ]
    return [
        *invalid,
        [*zeros, math.nan],
        [math.inf, *zeros],
        [0.0, -math.inf, *zeros[1:]],
    ]


def _edge_case_entries(width):
    valid = [[], [(3, 0.0)], [(5, 0.1), (2, 1.0), (5, -0.1)], [(width - 1, -2.0)]]
    invalid = [
        None,
        [None],
        [(None, 1.0)],
        [(1, None)],
        [(-1, 1.0)],
        [(width, math.nan)],
    ]
    non_finite = [
        [(4, math.nan), (0, 1.0)],
        [(6, math.inf)],
        [(8, math.inf), (8, -math.inf)],
    ]
    return [
        *((width, entries) for entries in valid + invalid + non_finite),
        (None, []),
        (width + 1, [(1, 1.0)]),
    ]


def _random_entries(rng, width, count):
    return [
        (int(rng.zipf(1.3)) % min(width, 300), float(rng.normal(1, 1)))
        for _ in range(count)
    ]


def _side_tables(rng):
    def build_folder_records(name, vectors):
        ignored_records = [
            (name, file, 0, *vectors[0])
            for file in ("PART-9", "_temporary", "x-part-9")
        ]
        return [
            (name, f"part-{i // 4}", i % 4, *vector) for i, vector in enumerate(vectors)
        ] + ignored_records

    def build_dense_weights(names, col_21_value=0.0):
        vectors = rng.normal(size=(len(names), 24))
        vectors[:, 21] = col_21_value
        vectors[2] = vectors[1]
        return [
            *zip(names, vectors.tolist()),
            (names[0], None),
            (None, vectors[0].tolist()),
        ]

    def build_sparse_weights(names):
        vectors = [(name, 20000, _random_entries(rng, 20000, 40)) for name in names]
        return [
            *vectors,
            ("twin", *vectors[1][1:]),
            ("empty", 20000, []),
            (names[0], 20001, []),
        ]

    classes = [
        *build_dense_weights([*CLASSES, "books"]),
        ("zero", [0.0] * 24),
        ("infinite", [math.inf] * 24),
    ]
    next_classes = [
        *classes[1:3],
        ("zero", [-0.0] * 24),
        *build_dense_weights(["books", "new", "a_b"]),
    ]
    dense_folders = {
        "classes": classes,
        "classes_next": next_classes,
        "segments": build_dense_weights([f"segment {i}" for i in range(30)]),
        "basis": build_dense_weights(["u", "v", "w", "u"], col_21_value=0.5),
        "starts": [
            *build_dense_weights(["p", "q", "r", "s"], col_21_value=1e6),
            ("far", [0.0] * 24),
        ],
    }
    offsets = {
        name: [*rng.normal(size=(2, width)).tolist(), None, [1.0]]
        for name, width in (("features", 24), ("tags", 48))
    }
    return {
        "weight_vectors": [
            record
            for name, vectors in dense_folders.items()
            for record in build_folder_records(name, vectors)
        ],
        "sparse_weights": build_folder_records("classes", build_sparse_weights(CLASSES))
        + build_folder_records("basis", build_sparse_weights(["u", "v"])),
        "offset_vectors": [
            (name, "means", pos, 1, vec)
            for name, vectors in offsets.items()
            for pos, vec in enumerate(vectors)
        ],
        "shape_files": [
            ("dims", "_SUCCESS", ""),
            (
                "dims",
                "a",
                ' {"numUsers": 5, "numFeatures": 24, "numResponses": 2}\r\n{"numFeatures": 1}',
            ),
            ("dims", "b", '{"numItems": 50, "numTerms": 20000, "numResponses": 6}'),
            ("dims", "c", '{"numTerms": 7, "ratio": 0.5}'),
            ("dims2", "a", '{"numUsers": 4400000000, "numterms": 1}'),
            ("dims2", "b", "not JSON"),
        ],
    }
