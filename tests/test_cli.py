"""The command line lists the jobs and runs one to a new folder."""

import os

from claimsight.__main__ import jobs, main


def test_run_writes_the_result(spark, small_dir, tmp_path):
    out = os.path.join(str(tmp_path), "top_spikes")
    assert main(["run", "top_spikes", "--tables", small_dir, "--out", out]) == 0
    assert spark.read.parquet(out).count() == 20


def test_commands_that_load_claims(spark, odd_dir, tmp_path):
    from claimsight.sources.tables import read_bronze
    # Two made-up claims on one day.
    lines = [f'{{"claim_id":"c{i}","patient_id":"m","provider_id":"p","procedure_code":"1","billed_amount":{5 + i},"submitted_at":"2026-07-0{i + 1}"}}' for i in range(2)]
    (tmp_path / "day").mkdir()
    (tmp_path / "day" / "claims.jsonl").write_text("\n".join(lines))
    spark.read.parquet(f"{odd_dir}/claim_messages.parquet").write.parquet(str(tmp_path / "topic"))
    assert main(["ingest", "--source", str(tmp_path / "day"), "--target", str(tmp_path / "bronze")]) == 0
    assert read_bronze(spark, str(tmp_path / "bronze")).count() == 2
    assert main(["stream", "--source", str(tmp_path / "topic"), "--target", str(tmp_path / "streamed"), "--checkpoint", str(tmp_path / "progress"), "--once"]) == 0
    assert read_bronze(spark, str(tmp_path / "streamed")).count() == spark.read.parquet(str(tmp_path / "topic")).count()
    assert main(["daily", "--source", str(tmp_path / "day"), "--namespace", "cli_claims", "--location", str(tmp_path / "standing")]) == 0
    assert spark.table("cli_claims.mart_fraud_signals").count() == 2
