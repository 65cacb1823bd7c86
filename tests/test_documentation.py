from __future__ import annotations

import re
from datetime import datetime
from pathlib import Path

from huddle import Centroids
from huddle.runtime import create_local_dataframe
from tests.compare import rows_of

ROOT = Path(__file__).resolve().parents[1]


def test_all_queries_are_documented():
    documented = set(
        re.findall(r"^\| `(\w+)`", (ROOT / "QUERIES.md").read_text(), re.MULTILINE)
    )
    modules = [
        path
        for path in (ROOT / "huddle" / "queries").glob("*.py")
        if path.stem not in ("inputs", "sql")
    ]
    defined = {
        name
        for path in modules
        for name in re.findall(r"^def ([a-z]\w*)", path.read_text(), re.MULTILINE)
    }
    assert documented == defined


def test_readme_examples_run(spark, make_points, tmp_path):
    fitting_example, serving_example, _ = re.findall(
        r"```python\n(.*?)```", (ROOT / "README.md").read_text(), re.DOTALL
    )

    def run_example(example: str, **variables) -> dict:
        namespace = {"spark": spark, **variables}
        exec(
            re.sub(
                r'"(orders|inbox|labelled-uploads|checkpoint|labels)"',
                rf'"{tmp_path}/\1"',
                example,
            ),
            namespace,
        )
        return namespace

    spark.range(12).selectExpr(
        "id quantity", "id * id price", "0.5 discount"
    ).write.parquet(f"{tmp_path}/orders")
    assert (
        run_example(fitting_example)["labelled"].select("cluster_id").distinct().count()
        == 7
    )

    spark.sql("SELECT 1L line_id, 2L sensor_id, 't,1,1,1' line").write.parquet(
        f"{tmp_path}/inbox"
    )
    schema = "change_id long, point_id long, changed_at timestamp_ntz, is_deleted boolean, features array<double>"
    serving_namespace = run_example(
        serving_example,
        points=make_points([(0, 0, 0), (9, 9, 9)]),
        changes=create_local_dataframe(
            spark, [(1, 5, datetime(2024, 1, 1), False, [8.0] * 3)], schema
        ),
        model=Centroids.of([(0, 0, 0)]),
        next_model=Centroids.of([(0, 0, 0), (9, 9, 9)]),
    )
    assert serving_namespace["labelled"].read().count() == 1
    assert sorted(rows_of(serving_namespace["moved"].select("point_id"))) == [
        (1,),
        (5,),
    ]
