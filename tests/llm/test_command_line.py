from tests.support import get_file_mtimes
from tillwise.llm.__main__ import main


def test_secret_scan_rerun_reuses_ledger_in_output_folder(spark, sample_shop, output):
    args = ["secret_findings", "--data", sample_shop, "--output", output.root]
    main(args)
    ledger_mtimes = get_file_mtimes(output.path("secret_ledger"))
    initial_findings = sorted(output.read_table("secret_findings").collect())
    main(args)
    assert (
        ledger_mtimes and get_file_mtimes(output.path("secret_ledger")) == ledger_mtimes
    )
    assert sorted(output.read_table("secret_findings").collect()) == initial_findings
