"""Run a corpus plan over a data folder, and store its result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from fleetmotion.llm import plans
from fleetmotion.session import build_session

PLANS = {
    plan.__name__: plan
    for plan in (
        plans.warc_round_trip,
        plans.url_verdicts,
        plans.quality_verdicts,
        plans.quality_scores,
        plans.near_duplicate_components,
        plans.benchmark_contamination,
        plans.pii_surrogates,
        plans.token_counts,
        plans.packed_pieces,
        plans.shard_assignments,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="fleetmotion.llm",
        description=__doc__,
        epilog="\n".join(
            f"{name}\n    {f.__doc__.splitlines()[0]}" for name, f in PLANS.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "plan", choices=PLANS, metavar="PLAN", help="one of the plans below"
    )
    parser.add_argument("data_dir", help="folder of Parquet tables")
    parser.add_argument("target", help="new folder for the result")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(args.plan)
    PLANS[args.plan](spark, args.data_dir).write.parquet(args.target)


if __name__ == "__main__":
    main()
