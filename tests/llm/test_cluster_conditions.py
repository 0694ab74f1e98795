"""What a cluster adds to one machine: tasks that die halfway, and storage that is not mounted."""

from random import Random

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import udf

from flowtally.llm.__main__ import main
from flowtally.llm.near_duplicates import duplicate_classes
from flowtally.llm.repeats import remove_repeats
from flowtally.paths import SharedPath
from flowtally.session import scoped_settings
from tests.comparison import assert_same_rows
from tests.llm.corpus import documents, prose


@pytest.mark.parametrize("operator", [duplicate_classes, remove_repeats])
def test_dying_tasks_and_a_remote_folder_change_nothing_and_steps_are_freed(
    spark, operator
):
    @udf("boolean")
    def survives(doc_id):
        if doc_id % 7 == 0 and TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost")
        return True

    docs = documents(
        spark, [f"{prose(Random(i % 10), 60)} {i % 20}" for i in range(40)]
    )
    folder = SharedPath(spark, f"viewfs://remote/shared/{operator.__name__}")
    elsewhere = {
        "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
        "spark.checkpoint.dir": str(folder),
    }
    with scoped_settings(spark, elsewhere):
        disturbed = operator(docs.filter(survives("doc_id")))
    assert_same_rows(disturbed, operator(docs))
    assert folder.glob("*/part-*") and not folder.glob("*/*/part-*")


def test_the_command_line_reads_and_writes_remote_folders(spark, monkeypatch):
    monkeypatch.setattr("flowtally.llm.__main__.build_session", lambda name: spark)
    folder = "viewfs://remote/shared/command-line"
    documents(spark, ["write to nobody@mail.test"]).write.parquet(
        f"{folder}/documents.parquet"
    )
    main(["personal_data_spans", folder, f"{folder}/spans"])
    assert spark.read.parquet(f"{folder}/spans").first().spans == "email:9:25"
