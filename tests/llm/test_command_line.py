"""Test running corpus jobs by name from the command line."""

from hazeline.llm import __main__ as command_line


def test_cli_writes_job_output(spark, documents, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda *_: spark)
    # Dummy password, not a real credential.
    documents([(1, "password: not-a-real-one")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    command_line.main(
        ["secret_report", "--data-dir", str(tmp_path), "--output", f"{tmp_path}/out"]
    )
    assert spark.read.parquet(f"{tmp_path}/out").first().spans == "assign:0:24"
