"""Run a corpus job: ``python -m tillwise.llm NAME --data DIR --output DIR``."""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillwise.llm import jobs
from tillwise.runtime.session import build_session, local_session
from tillwise.sources.outputs import OutputFolder

_JOBS = (
    jobs.quality_scores,
    jobs.jaccard_groups,
    jobs.repeated_passages,
    jobs.personal_data,
    jobs.secret_findings,
    jobs.source_mix,
    jobs.bpe_round_trip,
    jobs.hilbert_neighbours,
    jobs.threshold_top_k,
)


def main(argv: Sequence[str] | None = None) -> None:
    jobs_by_name = {job.__name__: job for job in _JOBS}
    parser = ArgumentParser(
        prog="tillwise.llm", description="Prepare text for language models."
    )
    parser.add_argument("name", choices=jobs_by_name)
    parser.add_argument(
        "--data", required=True, metavar="PATH", help="folder of input tables"
    )
    parser.add_argument("--output", required=True, metavar="PATH")
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine alone"
    )
    args = parser.parse_args(argv)

    spark = SparkSession.getActiveSession()
    if spark is None:
        spark = local_session(args.local) if args.local else build_session()
    output = OutputFolder.at(spark, args.output)
    job = jobs_by_name[args.name]
    job_kwargs = (
        {"ledger_folder": output.claim("secret_ledger")}
        if job is jobs.secret_findings
        else {}
    )
    output.write_table(args.name, job(spark, args.data, **job_kwargs)).show()


if __name__ == "__main__":
    main()
