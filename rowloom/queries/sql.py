"""Shared common table expressions (CTEs) for the DuckDB reference queries.

These deliberately use brute-force logic to stay independent of the Spark implementations they validate.
"""

from __future__ import annotations


def build_statement(*parts: str) -> str:
    """Build a WITH statement from a sequence of CTEs followed by the final query."""
    return "WITH " + ",\n".join(parts[:-1]) + "\n" + parts[-1]


def dense_predicate(width: int | str, finite: bool) -> str:
    predicate = "isfinite(e)" if finite else "e IS NOT NULL"
    return (
        f"len(vec) = {width} AND len(list_filter(vec, lambda e: {predicate})) = {width}"
    )


def sparse_predicate(width: int | str, finite: bool) -> str:
    predicate = "e.col_id >= 0 AND e.col_id < size AND " + (
        "isfinite(e.value)" if finite else "e.value IS NOT NULL"
    )
    return f"size = {width} AND len(list_filter(entries, lambda e: {predicate})) = len(entries)"


def dense_cte(name: str, source: str, width: int | str, finite: bool = True) -> str:
    """Build the CTEs `name` (valid records, numbered by `rec`) and `name_cells` (one row per element)."""
    return f"""
{name} AS MATERIALIZED (SELECT row_number() OVER () AS rec, * FROM {source} WHERE {dense_predicate(width, finite)}),
{name}_cells AS (
    SELECT * EXCLUDE (vec), generate_subscripts(vec, 1) - 1 AS col_id, unnest(vec) AS value FROM {name})"""


def sparse_cte(name: str, source: str, width: int | str, finite: bool = True) -> str:
    """Build the CTEs `name` (valid records, numbered by `rec`) and `name_cells` (non-zero sums by record, column)."""
    return f"""
{name} AS MATERIALIZED (SELECT row_number() OVER () AS rec, * FROM {source} WHERE {sparse_predicate(width, finite)}),
{name}_cells AS (
    SELECT * EXCLUDE (value), sum(value) AS value
    FROM (SELECT * EXCLUDE (size, entries), unnest(entries, recursive := true) FROM {name})
    GROUP BY ALL HAVING sum(value) <> 0)"""


def dense_weights_cte(name: str, folder: str, finite: bool = True) -> str:
    return dense_cte(
        name,
        _latest_per_name_sql("weight_vectors", folder, dense_predicate(24, finite)),
        24,
        finite,
    )


def sparse_weights(name: str, folder: str, finite: bool = True) -> str:
    return sparse_cte(
        name,
        _latest_per_name_sql("sparse_weights", folder, sparse_predicate(20000, finite)),
        20000,
        finite,
    )


def offset(name: str, folder: str, width: int) -> str:
    valid_rows_sql = f"FROM offset_vectors WHERE folder = '{folder}' AND {dense_predicate(width, False)}"
    return dense_cte(
        name,
        f"(SELECT vec {valid_rows_sql} ORDER BY file_name DESC, pos DESC LIMIT 1)",
        width,
        False,
    )


def columns(width: int) -> str:
    return f"all_columns AS (SELECT range AS col_id FROM range({width}))"


def declared_size_sql(field: str) -> str:
    """Build a scalar subquery for a dimension declared in the shape files. Requires `SIZES_CTE`."""
    return f"(SELECT number FROM sizes WHERE field = '{field}')"


def _latest_per_name_sql(table: str, folder: str, predicate: str) -> str:
    return f"""(
    SELECT * EXCLUDE (folder, file_name, pos) FROM {table}
    WHERE folder = '{folder}' AND starts_with(file_name, 'part-') AND name IS NOT NULL AND {predicate}
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY file_name DESC, pos DESC) = 1)"""


FEATURES_CTE = dense_cte("x", "dense_rows", 24)
FEATURES_WITH_NAN_CTE = dense_cte("x", "dense_rows", 24, finite=False)
RESPONSES_CTE = dense_cte("y", "response_rows", 6)
RESPONSES_WITH_NAN_CTE = dense_cte("y", "response_rows", 6, finite=False)
TERMS_CTE = sparse_cte("s", "sparse_rows", 20000)
TERMS_WITH_NAN_CTE = sparse_cte("s", "sparse_rows", 20000, finite=False)
ITEM_TERMS_CTE = sparse_cte("k", "item_term_rows", 20000)
T = sparse_cte("t", "item_tag_rows", 48)
TAGS_WITH_NAN_CTE = sparse_cte("t", "item_tag_rows", 48, finite=False)

TAGS_ZERO_FILLED_CTE = f"""{columns(48)},
t_filled AS (
    SELECT t.rec, t.row_id, t.load_date, col_id, coalesce(value, 0) AS value
    FROM t CROSS JOIN all_columns LEFT JOIN t_cells USING (rec, col_id))"""

INTERESTS_CTE = """
r AS MATERIALIZED (
    SELECT row_id, col_id, sum(value) AS value FROM user_item_cells
    WHERE row_id IS NOT NULL AND col_id IS NOT NULL AND isfinite(value)
    GROUP BY ALL HAVING sum(value) <> 0)"""

FEATURES_MINUS_MEANS_CTE = """
x_minus_means AS (SELECT * REPLACE (value - avg(value) OVER (PARTITION BY col_id) AS value) FROM x_cells)"""

# For sums of products: subtracting the minimum before mean-centring reduces rounding error in columns far from zero.
FEATURES_CENTRED_CTE = """
x_centred AS MATERIALIZED (
    SELECT * REPLACE (value - avg(value) OVER (PARTITION BY col_id) AS value)
    FROM (SELECT * REPLACE (value - min(value) OVER (PARTITION BY col_id) AS value) FROM x_cells))"""

FEATURE_SCORES_CTE = """
scores AS (
    SELECT x.rec, x.row_id, x.load_date, w.name, sum(x.value * w.value) AS score
    FROM x_cells x JOIN w_cells w USING (col_id) GROUP BY ALL)"""

TERM_SCORES_CTE = """
scores AS (
    SELECT s.rec, s.row_id, w.name, coalesce(score, 0) AS score
    FROM s CROSS JOIN w LEFT JOIN (
        SELECT s.rec, w.name, sum(s.value * w.value) AS score
        FROM s_cells s JOIN w_cells w USING (col_id) GROUP BY ALL
    ) shared ON shared.rec = s.rec AND shared.name = w.name)"""

SIZES_CTE = r"""
shape_lines AS MATERIALIZED (
    SELECT folder, file_name, regexp_extract(content, '^[^\r\n]*') AS line FROM shape_files
    WHERE folder IN ('dims', 'dims2')
      AND regexp_full_match(line, '\s*\{\s*"[^"]*"\s*:\s*-?\d+\s*(,\s*"[^"]*"\s*:\s*-?\d+\s*)*\}\s*')),
sizes AS MATERIALIZED (
    SELECT field, arg_max((line ->> field)::BIGINT, (folder, file_name)) AS number
    FROM (SELECT *, unnest(json_keys(line)) AS field FROM shape_lines) GROUP BY field)"""
