"""End-to-end job tests: CLI, output files, failure recovery and idempotency."""

import math
import os
from datetime import date, datetime

import numpy as np
import pytest
from numpy.testing import assert_allclose

import rowloom
from rowloom.cli import COMMANDS, main
from rowloom.cluster.files import HadoopPath
from rowloom.errors import InputError, OutputExistsError, ShapeError
from rowloom.plans import maintenance, means, models, storage
from rowloom.sources.models import read_linear_model
from rowloom.sources.tables import SnapshotTable
from tests.builders import (
    WEIGHTS,
    A,
    B,
    P,
    S,
    to_arrow_table,
    as_lists,
    cells,
    dense,
    dense_table,
    scores_by_name,
    sparse_table,
    vectors,
    write,
)

MARCH = [date(2024, 3, day) for day in range(1, 5)]


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@pytest.fixture
def stop_before_publishing(monkeypatch):
    """Return a function that makes the next rename to a path with the given suffix fail."""

    def inject_failure(suffix):
        original_move_to = HadoopPath.move_to

        def fail_once(source, target):
            if not target.uri.endswith(suffix):
                return original_move_to(source, target)
            monkeypatch.undo()
            raise SimulatedCrash

        monkeypatch.setattr(HadoopPath, "move_to", fail_once)

    return inject_failure


@pytest.fixture
def a_path(tmp_path):
    return write(tmp_path / "in" / "a.parquet", dense_table([*A, [1, 2], None]))


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


def read_quarantine(spark, output_dir):
    return sorted(
        spark.read.parquet(f"{output_dir}/_quarantine")
        .select("row_id", "reason")
        .collect()
    )


def test_means_job_writes_single_file_and_overwrites_output(
    spark, tmp_path, a_path, out
):
    assert (
        main(["column-means", write(tmp_path / "s.parquet", sparse_table(S)), out]) == 0
    )
    assert main(["column-means", a_path, out]) == 0
    assert len(list((tmp_path / "out").glob("part-*"))) == 1
    assert spark.read.parquet(out).collect() == [(1, [3, 4, 5])]
    assert read_quarantine(spark, out) == [(4, "wrong_width"), (5, "null_vector")]


def test_means_subtraction_and_scoring_jobs_can_be_chained(
    spark, tmp_path, a_path, out
):
    means_path = str(tmp_path / "means")
    centred_path = str(tmp_path / "centred")
    write(tmp_path / "weights" / "part-0", dense_table({"a": WEIGHTS["a"]}, "name"))
    assert main(["column-means", a_path, means_path]) == 0
    assert main(["subtract-vector", a_path, means_path, centred_path]) == 0
    assert main(["dot-products", centred_path, str(tmp_path / "weights"), out]) == 0
    assert sorted(spark.read.parquet(out).collect()) == [
        ("0_a", 0),
        ("1_a", 0),
        ("2_a", -3),
        ("3_a", 3),
    ]


def test_failures_return_nonzero_exit_code(spark, tmp_path, a_path, out, capsys):
    assert main(["transpose", a_path, str(tmp_path / "in")]) == 1
    assert "already exists" in capsys.readouterr().err
    assert main(["column-means", str(tmp_path / "missing"), out]) == 1
    assert main(["dot-products", a_path, str(tmp_path / "missing"), out]) == 1
    assert main(["transpose", a_path, out, "--rows-field", "numRows"]) == 1
    assert (
        main(
            [
                "transpose-times",
                a_path,
                a_path,
                out,
                "--rows-a-number",
                "4",
                "--rows-b-number",
                "5",
            ]
        )
        == 1
    )
    assert [path.name for path in tmp_path.iterdir()] == ["in"]
    with pytest.raises(SystemExit, match="2"):
        main(["column-means", a_path, out, "one-too-many"])


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([command, "--help"])
    assert "_path" in capsys.readouterr().out


def test_transpose_job_reads_shape_file_and_respects_num_files(
    spark, tmp_path, a_path, out
):
    (tmp_path / "dims.json").write_text('{"users": 3, "items": 3}')
    shape_args = [
        "--shape-paths",
        str(tmp_path / "dims.json"),
        "--rows-field",
        "users",
        "--cols-field",
        "items",
    ]
    assert main(["transpose", a_path, out, *shape_args, "--num-files", "2"]) == 0
    assert len(list((tmp_path / "out").glob("part-*"))) == 2
    assert as_lists(spark.read.parquet(out), (3, 3)) == np.transpose(A[:3]).tolist()
    assert (3, "bad_row_id") in read_quarantine(spark, out)


def test_transpose_then_transpose_times_matches_matmul(spark, tmp_path, a_path, out):
    p_path = write(tmp_path / "p.parquet", sparse_table(P))
    transposed = str(tmp_path / "transposed")
    direct = str(tmp_path / "direct")
    assert (
        main(["transpose", a_path, transposed])
        == main(["transpose-times", transposed, p_path, out])
        == 0
    )
    assert (
        main(["matmul", a_path, p_path, direct])
        == main(["convert", direct, f"{direct}-dense", "dense"])
        == 0
    )
    assert as_lists(spark.read.parquet(out), (4, 2)) == np.dot(A, P).tolist()
    assert vectors(spark.read.parquet(f"{direct}-dense")) == np.dot(A, P).tolist()


@pytest.mark.parametrize(
    ("options", "expected"), [([], [66, 58, 111]), (["--centred"], [30, 10, 51])]
)
def test_gram_job(spark, a_path, out, options, expected):
    assert main(["gram", a_path, out, *options]) == 0
    assert as_lists(spark.read.parquet(out), (3, 3))[0] == expected


def test_shape_check_job(spark, tmp_path, a_path, out):
    (tmp_path / "dims.json").write_text('{"items": 3}')
    shape_args = [
        "--shape-paths",
        str(tmp_path / "dims.json"),
        "--rows-number",
        "6",
        "--cols-field",
        "items",
    ]
    assert main(["check-shape", a_path, out, *shape_args]) == 0
    assert spark.read.parquet(out).collect() == [(6, 3, 6, 6, 0, 5, 2, 3, 12, False)]


def test_saved_pca_model_projects_new_rows(spark, tmp_path, a_path, out):
    model = str(tmp_path / "model")
    new_rows = write(tmp_path / "new.parquet", dense_table([[3, 4, 7]]))
    assert main(["pca", a_path, model, "3"]) == 0
    assert (
        main(
            [
                "project-rows",
                new_rows,
                f"{model}/components",
                out,
                "--means-path",
                f"{model}/means",
            ]
        )
        == 0
    )
    assert_allclose(
        np.linalg.norm([row.score for row in spark.read.parquet(out).collect()]), 2
    )


def test_crashed_job_leaves_no_partial_output_and_can_be_retried(
    spark, tmp_path, a_path, out, stop_before_publishing
):
    stop_before_publishing("/out")
    with pytest.raises(SimulatedCrash):
        storage.validate_job(spark, a_path, out)
    assert [path.name for path in tmp_path.iterdir()] == ["in"]
    storage.validate_job(spark, a_path, out)
    assert vectors(spark.read.parquet(out)) == A


@pytest.mark.parametrize(
    ("job", "options"), [(means.center_columns_job, ()), (models.pca_reduce_job, (3,))]
)
def test_rerun_reuses_completed_stage(
    spark, tmp_path, a_path, out, stop_before_publishing, job, options
):
    first_stage_dir = tmp_path / "first"
    stop_before_publishing("/out")
    with pytest.raises(SimulatedCrash):
        job(spark, a_path, str(first_stage_dir), out, *options)
    stage_files = sorted(first_stage_dir.rglob("*"))
    for _ in range(2):
        job(spark, a_path, str(first_stage_dir), out, *options)
    assert sorted(first_stage_dir.rglob("*")) == stage_files
    assert_allclose(
        np.square(vectors(spark.read.parquet(out))).sum(axis=1), [12, 18, 81, 49]
    )


def test_stage_output_from_different_input_is_not_reused(spark, tmp_path, a_path, out):
    means.center_columns_job(spark, a_path, str(tmp_path / "means"), out)
    other_path = write(tmp_path / "other.parquet", dense_table(A[:2]))
    with pytest.raises(OutputExistsError, match="not made from this input"):
        means.center_columns_job(
            spark, other_path, str(tmp_path / "means"), str(tmp_path / "other-out")
        )


def test_in_place_compaction(spark, tmp_path, a_path):
    input_dir = str(tmp_path / "in")
    assert main(["compact", input_dir, input_dir, "1", "--replace"]) == 0
    assert vectors(spark.read.parquet(input_dir)) == A


def test_reindexing_writes_dictionaries_and_reusable_shape_metadata(
    spark, tmp_path, out
):
    storage.compact_indices_job(
        spark, write(tmp_path / "s.parquet", sparse_table(S)), out
    )
    assert sorted(spark.read.parquet(f"{out}/{storage.ROW_DICTIONARY}").collect()) == [
        (0, 0),
        (2, 1),
        (5, 2),
    ]
    assert sorted(spark.read.parquet(f"{out}/{storage.COL_DICTIONARY}").collect()) == [
        (0, 0),
        (1, 1),
        (3, 2),
    ]
    assert (
        tmp_path / "out" / "_shape" / "part-00000"
    ).read_text() == '{"numRows": 3, "numCols": 3}\n'
    shape_args = [
        "--shape-paths",
        f"{out}/_shape",
        "--rows-field",
        "numRows",
        "--cols-field",
        "numCols",
    ]
    assert main(["transpose", out, str(tmp_path / "t"), *shape_args]) == 0
    assert as_lists(spark.read.parquet(str(tmp_path / "t")), (3, 3)) == [
        [2, 0, 6],
        [0, -4, 0],
        [4, 8, 0],
    ]


def test_saved_statistics_load_as_offsets(spark, tmp_path, a_path, out):
    means.standardize_job(spark, a_path, out)
    means.quantiles_job(spark, a_path, str(tmp_path / "q"), percents=[99])
    assert rowloom.read_offset(spark, f"{out}/{means.SCALING_MEANS}", 3).tolist() == [
        3,
        4,
        5,
    ]
    assert_allclose(
        rowloom.read_offset(spark, f"{out}/{means.SCALING_STDDEVS}", 3),
        np.std(A, axis=0, ddof=1),
    )
    assert rowloom.read_offset(
        spark, str(tmp_path / "q" / means.MEDIANS), 3
    ).tolist() == [1, 2, 3]


@pytest.mark.parametrize(
    ("command", "folder"),
    [
        ("class-centroids", ""),
        ("naive-bayes", "/weights"),
        ("logistic-regression", "/weights"),
    ],
)
def test_fitted_class_vectors_load_as_weights(
    spark, tmp_path, a_path, out, command, folder
):
    labels_path = write(
        tmp_path / "labels.parquet",
        to_arrow_table(row_id=[0, 1, 2], label=["x", "y", "x"]),
    )
    assert main([command, a_path, labels_path, out]) == 0
    weights = rowloom.read_weights(spark, out + folder, 3, finite=True)
    assert sorted(row.name for row in weights.rows.collect()) == ["x", "y"]


def test_purchase_job_derives_shape_from_dimension_tables(
    spark, tmp_path, skewed_shop, out
):
    table_paths = [
        f"{skewed_shop}/{name}.parquet"
        for name in ("customer", "orders", "lineitem", "part")
    ]
    assert main(["purchase-matrix", *table_paths, out]) == 0
    assert (
        tmp_path / "out" / "_shape" / "part-00000"
    ).read_text() == '{"numRows": 20, "numCols": 31}\n'


def test_qr_job_factors_reconstruct_input_and_dependent_columns_fail(
    spark, tmp_path, a_path, out
):
    assert main(["qr", write(tmp_path / "s.parquet", sparse_table(S)), out]) == 1
    assert main(["qr", a_path, out]) == 0
    q, r = (
        vectors(spark.read.parquet(path))
        for path in (out, f"{out}/{models.UPPER_FACTOR}")
    )
    assert_allclose(np.dot(q, r), A, atol=1e-13)


def test_saved_singular_vectors_load_as_weights(spark, a_path, out):
    assert main(["truncated-svd", a_path, out, "2"]) == 0
    scores = scores_by_name(
        rowloom.dot_products(dense(spark, A), rowloom.read_weights(spark, out, 3))
    )
    norms = np.linalg.norm([scores["component_0"], scores["component_1"]], axis=1)
    assert_allclose(norms, np.linalg.svd(A, compute_uv=False)[:2])


def test_held_out_values_do_not_leak_into_predictions(spark, tmp_path):
    ratings = 1.0 + np.arange(36).reshape(6, 6) % 5
    predictions = []
    for name, diagonal in (("low", 1), ("high", 100)):
        np.fill_diagonal(ratings, diagonal)
        ratings_path = write(
            tmp_path / f"{name}.parquet", cells(spark, ratings).toArrow()
        )
        models.factorize_job(
            spark, ratings_path, str(tmp_path / name), iterations=1, hold_out_one_in=6
        )
        predictions.append(
            as_lists(
                spark.read.parquet(str(tmp_path / name / models.HELD_OUT)),
                (6, 6),
                "prediction",
            )
        )
    assert np.diagonal(predictions[0]).all()
    assert_allclose(*predictions)


def test_saved_model_predictions_include_intercepts(
    spark, tmp_path, a_path, out, any_scale
):
    targets = np.array(A) @ P + [100, -100]
    models.ridge_job(
        spark,
        a_path,
        write(tmp_path / "y.parquet", dense_table(targets)),
        out,
        penalty=1e-9,
    )
    predictions = scores_by_name(
        rowloom.dot_products(dense(spark, A), read_linear_model(spark, out, 3))
    )
    assert_allclose([predictions["0"], predictions["1"]], targets.T)


def test_reprocessing_load_overwrites_its_summary(spark, tmp_path, out):
    loads_path = write(
        tmp_path / "rows.parquet",
        dense_table(B, load_date=[MARCH[0], MARCH[0], MARCH[1], MARCH[1]]),
    )
    maintenance.summarise_loads_job(spark, loads_path, out)
    corrected_path = write(
        tmp_path / "corrected.parquet",
        dense_table([[9, 9], [5, 5]], load_date=MARCH[:2]),
    )
    assert main(["summarise-loads", corrected_path, out, "--loads", "2024-03-02"]) == 0
    assert sorted(rowloom.read_table(spark, out).collect()) == [
        (MARCH[0], 2, [1, 1]),
        (MARCH[1], 1, [5, 5]),
    ]


def test_upsert_recovers_from_crash_and_is_idempotent(
    spark, tmp_path, out, stop_before_publishing
):
    noon = datetime(2024, 3, 1, 12)
    evening = datetime(2024, 3, 1, 18)
    records = [(1, [1]), (1, [2]), (2, [5]), (1, [math.nan])]
    loads_path = write(
        tmp_path / "rows.parquet",
        dense_table(
            records, load_date=MARCH, written_at=[evening, noon, None, evening]
        ),
    )
    maintenance.upsert_rows_job(spark, loads_path, out, max_loads=1)
    stop_before_publishing("/out/versions/000000000002.json")
    with pytest.raises(SimulatedCrash):
        maintenance.upsert_rows_job(spark, loads_path, out)
    assert rowloom.read_table(spark, out).collect() == [(1, evening, [1], 1)]
    for _ in range(2):
        maintenance.upsert_rows_job(spark, loads_path, out)
        assert sorted(rowloom.read_table(spark, out).collect()) == [
            (1, evening, [1], 2),
            (2, None, [5], 1),
        ]
    assert [
        row.reason for row in rowloom.read_table(spark, f"{out}/_quarantine").collect()
    ] == ["not_finite"]


def test_upsert_requires_load_date(spark, a_path, out, capsys):
    assert main(["upsert-rows", a_path, out]) == 1
    assert "without a load_date" in capsys.readouterr().err


def test_rescoring_is_incremental(spark, tmp_path, out, stop_before_publishing):
    rows_path = write(tmp_path / "rows.parquet", dense_table([[1, 2]]))
    old_weights = write(
        tmp_path / "old",
        dense_table({"same": [1, 0], "changed": [1, 1], "dropped": [3, 3]}, "name"),
    )
    new_weights = write(
        tmp_path / "new",
        dense_table({"same": [1, -0.0], "changed": [2, 2], "added": [0, 1]}, "name"),
    )
    maintenance.rescore_job(spark, rows_path, old_weights, out)
    initial_parts = set(SnapshotTable(spark, out).parts.values())
    stop_before_publishing("/out/versions/000000000002.json")
    with pytest.raises(SimulatedCrash):
        maintenance.rescore_job(spark, rows_path, new_weights, out)
    for _ in range(2):
        maintenance.rescore_job(spark, rows_path, new_weights, out)
        expected = [
            (0, "added", 2, "inserted"),
            (0, "changed", 6, "updated"),
            (0, "same", 1, "kept"),
        ]
        assert sorted(maintenance.read_score_table(spark, out).collect()) == expected
    assert len(initial_parts & set(SnapshotTable(spark, out).parts.values())) == 1


def test_rescoring_different_matrix_replaces_all_scores(spark, tmp_path, out):
    weights_path = write(tmp_path / "weights", dense_table({"w": [2]}, "name"))
    for value in (1, 5):
        maintenance.rescore_job(
            spark,
            write(tmp_path / f"{value}.parquet", dense_table([[value]])),
            weights_path,
            out,
        )
    assert maintenance.read_score_table(spark, out).collect() == [
        (0, "w", 10, "updated")
    ]


def test_detects_modified_input_with_same_file_size(spark, tmp_path, out):
    rows_path = write(tmp_path / "in" / "part-0", dense_table([[1], [3]]))
    weights_path = tmp_path / "weights"
    write(weights_path, dense_table({"w": [2]}, "name"))
    commands = [
        ["center-columns", rows_path, f"{out}-means", f"{out}-centred"],
        ["pca-reduce", rows_path, f"{out}-model", f"{out}-reduced", "1"],
        ["rescore", rows_path, str(weights_path), out],
    ]
    assert list(map(main, commands)) == [0, 0, 0]
    original_size = os.path.getsize(rows_path)
    assert (
        os.path.getsize(write(tmp_path / "in" / "part-0", dense_table([[5], [7]])))
        == original_size
    )
    assert list(map(main, commands)) == [1, 1, 0]
    assert sorted(
        row.score for row in maintenance.read_score_table(spark, out).collect()
    ) == [10, 14]


def test_later_loads_are_validated_against_table_width(spark, tmp_path, out):
    first_load = write(
        tmp_path / "first", dense_table({1: [1, 2, 3]}, load_date=MARCH[:1])
    )
    ragged_load = write(
        tmp_path / "second",
        dense_table({1: [9], 2: [9], 3: [4, 5, 6]}, load_date=[MARCH[1]] * 3),
    )
    for load in (first_load, ragged_load):
        assert (
            main(["upsert-rows", load, out])
            == main(["summarise-loads", load, f"{out}-sums"])
            == 0
        )
    assert vectors(rowloom.read_table(spark, out)) == [[1, 2, 3], [4, 5, 6]]
    assert vectors(rowloom.read_table(spark, f"{out}/_quarantine")) == [[9], [9]]
    assert max(rowloom.read_table(spark, f"{out}-sums").collect()) == (
        MARCH[1],
        1,
        [4, 5, 6],
    )
    with pytest.raises(ShapeError):
        maintenance.summarise_loads_job(spark, ragged_load, f"{out}-sums", width=1)


def test_upsert_rejects_late_arriving_file_for_merged_load(spark, tmp_path, out):
    write(tmp_path / "in" / "part-0", dense_table({1: [1]}, load_date=MARCH[:1]))
    maintenance.upsert_rows_job(spark, str(tmp_path / "in"), out)
    late_path = write(
        tmp_path / "in" / "part-1", dense_table({2: [2]}, load_date=MARCH[:1])
    )
    for input_path in (late_path, str(tmp_path / "in")):
        with pytest.raises(InputError, match="2024-03-01"):
            maintenance.upsert_rows_job(spark, input_path, out)


def test_summary_is_deleted_when_load_has_no_valid_records(spark, tmp_path, out):
    maintenance.summarise_loads_job(
        spark, write(tmp_path / "a", dense_table([[1], [2]], load_date=MARCH[:2])), out
    )
    maintenance.summarise_loads_job(
        spark, write(tmp_path / "b", dense_table([None], load_date=MARCH[:1])), out
    )
    assert rowloom.read_table(spark, out).collect() == [(MARCH[1], 1, [2])]


def test_null_ids_are_quarantined_by_jobs_that_require_ids(spark, tmp_path, out):
    rows_path = write(tmp_path / "rows", dense_table([(None, [1]), (7, [3])]))
    assert main(["column-means", rows_path, out]) == 0
    assert rowloom.read_offset(spark, out, 1).tolist() == [2]
    weights_path = write(tmp_path / "weights", dense_table({"w": [2]}, "name"))
    for command, *extra_args in (
        ["dot-products", weights_path],
        ["subtract-vector", out],
        ["transpose"],
        ["validate"],
    ):
        assert main([command, rows_path, *extra_args, f"{out}-{command}"]) == 0
        assert spark.read.parquet(f"{out}-{command}").count() == 1
        assert read_quarantine(spark, f"{out}-{command}") == [(None, "null_row_id")]


def test_means_job_reads_transpose_and_product_outputs_without_conversion(
    spark, a_path, out
):
    assert (
        main(["transpose", a_path, f"{out}-t", "--rows-number", "4", "--as-rows"]) == 0
    )
    assert main(["transpose-times", a_path, a_path, f"{out}-p", "--as-rows"]) == 0
    for input_path, expected in (
        (f"{out}-t", np.transpose(A)),
        (f"{out}-p", np.transpose(A) @ A),
    ):
        assert main(["column-means", input_path, out]) == 0
        assert_allclose(
            rowloom.read_offset(spark, out, expected.shape[1]), expected.mean(axis=0)
        )


@pytest.mark.parametrize(
    "form", [[], ["--binary-keys", "int"]], ids=["parquet", "binary"]
)
def test_sparse_matrix_with_max_declared_rows_transposes_to_vectors(
    spark, tmp_path, out, form
):
    rows_path = write(
        tmp_path / "rows", sparse_table({0: [1, 0, 2], 2**31 - 2: [0, 0, 5]})
    )
    for _ in range(2):
        assert (
            main(
                [
                    "transpose-then-means",
                    rows_path,
                    f"{out}-t",
                    out,
                    "--rows-number",
                    str(2**31 - 1),
                    *form,
                ]
            )
            == 0
        )
        assert spark.read.parquet(out).collect() == [
            (1, 2, 2**31 - 1, [(0, 1.5), (2**31 - 2, 2.5)])
        ]


def test_rejects_output_row_exceeding_task_memory_limit(
    spark, a_path, out, configure, capsys
):
    configure("spark.rowloom.modelBytes", 50)
    assert main(["transpose", a_path, out, "--rows-number", "1000", "--as-rows"]) == 1
    assert "longest row" in capsys.readouterr().err


def test_product_then_scores_job_can_be_retried_after_crash(
    spark, tmp_path, out, stop_before_publishing
):
    input_paths = [
        write(tmp_path / name, sparse_table(rows))
        for name, rows in (("b", B), ("a", A))
    ]
    weights_path = write(tmp_path / "weights", dense_table({"a": WEIGHTS["a"]}, "name"))
    command = ["product-then-scores", *input_paths, weights_path, f"{out}-product", out]
    stop_before_publishing("/out")
    with pytest.raises(SimulatedCrash):
        main(command)
    assert [main(command), main(command)] == [0, 1]
    assert sorted(spark.read.parquet(out).collect()) == [("0_a", -5), ("1_a", -8)]
