"""Queries that build, convert, reindex, compact and upsert stored matrices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rowloom.cluster.files import HadoopPath
from rowloom.cluster.threads import run_concurrently
from rowloom.matrix import Layout, RowMatrix
from rowloom.operators.layout import assemble_segments, to_cells, to_dense, to_sparse
from rowloom.operators.products import transpose
from rowloom.plans.maintenance import upsert_rows_job
from rowloom.plans.purchases import purchase_matrix_job
from rowloom.plans.storage import (
    compact_indices_job,
    compaction_job,
    convert_job,
    export_vectors_job,
)
from rowloom.queries import sql
from rowloom.queries.shop import (
    FEATURES,
    INTERESTS,
    RESPONSES,
    TAGS,
    TERMS,
    ShopDataset,
    TableSpec,
)
from rowloom.sources.matrices import read_records
from rowloom.sources.tables import read_table

ITEM_ID_BOUND = 10_000_000
USERS_PER_SEGMENT = 65_536
_SPARSE_ROWS = f"row_id bigint, {Layout.SPARSE.ddl}"
_BYTES_PER_FILE = 128 << 20
_ENTRIES = "coalesce(list({'col_id': col_id, 'value': value} ORDER BY col_id) FILTER (value <> 0), []) AS entries"

PURCHASE_MATRIX_SQL = sql.build_statement(
    """totals AS (
           SELECT o_custkey, l_partkey AS col_id, sum(l_quantity) AS value
           FROM lineitem JOIN orders ON l_orderkey = o_orderkey JOIN part ON l_partkey = p_partkey
           WHERE p_partkey >= 0 AND isfinite(l_quantity) GROUP BY ALL)""",
    f"""SELECT c_custkey AS row_id, (SELECT greatest(max(p_partkey) + 1, 0) FROM part) AS size, {_ENTRIES}
        FROM customer LEFT JOIN totals ON c_custkey = o_custkey GROUP BY c_custkey""",
)


def purchase_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the order tables into one sparse row of part quantities per customer."""
    shop = ShopDataset(spark, data_dir)
    output_path = shop.new_output("purchases")
    purchase_matrix_job(
        spark, *map(shop.path, ("customer", "orders", "lineitem", "part")), output_path
    )
    return shop.read_back(output_path, _SPARSE_ROWS)


def compacted_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the feature records into sorted files and return each record with its file name and row index."""
    shop = ShopDataset(spark, data_dir)
    input_path = shop.path(FEATURES)
    output_path = shop.new_output("compacted")
    num_files = max(
        spark.sparkContext.defaultParallelism,
        HadoopPath(spark, input_path).total_bytes() // _BYTES_PER_FILE,
    )
    compaction_job(spark, input_path, output_path, num_files, **FEATURES.declaration)
    compacted_df = shop.read_back(output_path, f"row_id bigint, {Layout.DENSE.ddl}")
    return compacted_df.selectExpr(
        "*", "_metadata.file_name", "_metadata.row_index AS pos"
    )


CURRENT_FEATURES_SQL = sql.build_statement(
    sql.FEATURES_CTE,
    """SELECT row_id, first(vec ORDER BY written_at DESC NULLS LAST, vec DESC) AS vec, count(*) AS n_records
       FROM x GROUP BY row_id""",
)


def current_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's latest features by initializing a table from the earliest load and upserting later loads."""
    shop = ShopDataset(spark, data_dir)
    table_path = shop.new_output("current-features")
    upsert_rows_job(
        spark, shop.path(FEATURES), table_path, max_loads=1, **FEATURES.declaration
    )
    upsert_rows_job(spark, shop.path(FEATURES), table_path, **FEATURES.declaration)
    return read_table(spark, table_path).select("row_id", "vec", "n_records")


VECTORS_THROUGH_BINARY_FILES_SQL = sql.build_statement(
    sql.FEATURES_WITH_NAN_CTE,
    sql.TERMS_WITH_NAN_CTE,
    f"""SELECT 'dense_rows' AS matrix, row_id, 24::BIGINT AS size, {_ENTRIES} FROM x_cells GROUP BY rec, row_id
        UNION ALL
        SELECT 'sparse_rows', s.row_id, size, {_ENTRIES}
        FROM s LEFT JOIN s_cells USING (rec) GROUP BY rec, s.row_id, size""",
)


def vectors_through_binary_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export features and search terms to SequenceFiles of binary vectors, then read them back as sparse rows."""
    shop = ShopDataset(spark, data_dir)

    def round_trip(table: TableSpec) -> DataFrame:
        output_path = shop.new_output("binary-vectors")
        export_vectors_job(spark, shop.path(table), output_path, **table.declaration)
        matrix = RowMatrix(read_records(spark, output_path, Layout.SPARSE), table.width)
        return matrix.keep(lit(table.name).alias("matrix"), "row_id").rows

    features_df, terms_df = run_concurrently(
        spark, lambda: round_trip(FEATURES), lambda: round_trip(TERMS)
    )
    return features_df.union(terms_df)


TERM_CELLS_SQL = sql.build_statement(
    sql.TERMS_WITH_NAN_CTE,
    "SELECT row_id, col_id, sum(value) AS value FROM s_cells GROUP BY ALL HAVING sum(value) <> 0",
)


def term_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the user-term matrix to cells (coordinate format) for use in SQL."""
    return to_cells(ShopDataset(spark, data_dir).matrix(TERMS, finite=False))


INTEREST_ROWS_SQL = sql.build_statement(
    sql.INTERESTS_CTE,
    "users AS (SELECT row_id FROM user_item_cells WHERE row_id IS NOT NULL UNION SELECT row_id FROM dense_rows)",
    f"""SELECT row_id, {ITEM_ID_BOUND}::BIGINT AS size, {_ENTRIES}
        FROM users LEFT JOIN (FROM r WHERE col_id >= 0 AND col_id < {ITEM_ID_BOUND}) USING (row_id) GROUP BY row_id""",
)


def interest_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the interest log to one sparse row per known user. Users with no interests get an empty row."""
    shop = ShopDataset(spark, data_dir)
    log_path = shop.path(INTERESTS)
    output_path = shop.new_output("interest-rows")
    options = INTERESTS._replace(width=ITEM_ID_BOUND).declaration
    convert_job(
        spark,
        log_path,
        output_path,
        Layout.SPARSE,
        row_id_paths=[log_path, shop.path(FEATURES)],
        finite=True,
        **options,
    )
    return shop.read_back(output_path, _SPARSE_ROWS)


DENSE_TAGS_SQL = sql.build_statement(
    sql.TAGS_WITH_NAN_CTE,
    sql.TAGS_ZERO_FILLED_CTE,
    "SELECT row_id, list(value ORDER BY col_id) AS vec FROM t_filled GROUP BY rec, row_id",
)


def dense_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each sparse tag record to a dense vector."""
    return to_dense(
        ShopDataset(spark, data_dir).matrix(TAGS, finite=False).keep("row_id")
    ).rows


SPARSE_RESPONSES_SQL = sql.build_statement(
    sql.RESPONSES_WITH_NAN_CTE,
    f"SELECT row_id, 6::BIGINT AS size, {_ENTRIES} FROM y_cells GROUP BY rec, row_id",
)


def sparse_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each dense response record to a sparse vector, dropping zeros."""
    return to_sparse(
        ShopDataset(spark, data_dir).matrix(RESPONSES, finite=False).keep("row_id")
    ).rows


ITEM_VECTORS_SQL = sql.build_statement(
    sql.INTERESTS_CTE,
    f"""SELECT row_id, col_id >> 16 AS segment, count(*) AS n_entries, {_ENTRIES}
        FROM (SELECT col_id AS row_id, row_id AS col_id, value FROM r) GROUP BY ALL""",
)


def item_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a sparse vector of users for each item, split into segments to bound the record size of popular items."""
    return assemble_segments(
        transpose(ShopDataset(spark, data_dir).matrix(INTERESTS)), USERS_PER_SEGMENT
    )


RENUMBERED_INTERESTS_SQL = sql.build_statement(
    sql.INTERESTS_CTE,
    """SELECT dense_rank() OVER (ORDER BY row_id) - 1 AS row_index,
           dense_rank() OVER (ORDER BY col_id) - 1 AS col_index, *
       FROM r""",
)


def renumbered_interests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reindex the user-item matrix with contiguous indices, keeping the original non-contiguous 64-bit IDs."""
    shop = ShopDataset(spark, data_dir)
    output_path = shop.new_output("renumbered")
    compact_indices_job(
        spark, shop.path(INTERESTS), output_path, layout=INTERESTS.layout
    )
    schema = "row_id bigint, col_id bigint, source_row_id bigint, source_col_id bigint, value double"
    return shop.read_back(output_path, schema).toDF(
        "row_index", "col_index", "row_id", "col_id", "value"
    )
