from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from tests.llm.prose import generate_text
from tests.support import collect_sorted, write_table
from tillhouse.llm.__main__ import main


def test_command_writes_output_and_refuses_to_overwrite(spark, tmp_path):
    write_table(
        tmp_path,
        "documents",
        "doc_id bigint, text string",
        [(1, generate_text(30, 1)), (2, generate_text(30, 2))],
    )
    write_table(
        tmp_path,
        "benchmark",
        "item_id bigint, text string",
        [(7, generate_text(30, 2))],
    )
    command = ["benchmark-overlap", str(tmp_path), str(tmp_path / "overlap")]
    main(command)
    with pytest.raises(AnalysisException, match="already exists"):
        main(command)
    assert collect_sorted(
        spark.read.parquet(command[-1]), "doc_id", "contaminated"
    ) == [(1, False), (2, True)]
