"""Command line: ``python -m leakguard <job> ...``; see ``leakguard.jobs``."""

from __future__ import annotations

import argparse
import json

from leakguard import jobs
from leakguard.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="leakguard")
    parser.add_argument("--master", default=None, help="Spark master; omit under spark-submit")
    parser.add_argument("--checkpoint-dir", default=None,
                        help="shared checkpoint folder, used only when spark.checkpoint.dir is unset")
    sub = parser.add_subparsers(dest="job", required=True)
    p = sub.add_parser("prepare", help="raw train/test flows (Parquet or *.csv) -> splits and manifest")
    p.add_argument("--train", required=True)
    p.add_argument("--test", required=True)
    p.add_argument("--out", required=True)
    f = sub.add_parser("features", help="splits -> saved variant state and validation")
    f.add_argument("--splits", required=True)
    f.add_argument("--out", required=True)
    b = sub.add_parser("baselines", help="splits -> baseline report table")
    b.add_argument("--splits", required=True)
    b.add_argument("--out", required=True)
    i = sub.add_parser("ingest", help="export lines (+ manifest) -> flows and quarantine")
    i.add_argument("--lines", required=True)
    i.add_argument("--manifest", default=None)
    i.add_argument("--out", required=True)
    a = sub.add_parser("apply", help="flows (Parquet or *.csv) + saved state of a variant -> features")
    a.add_argument("--flows", required=True)
    a.add_argument("--state", required=True)
    a.add_argument("--out", required=True)
    z = sub.add_parser("featurize", help="export lines (+ manifest) + saved state of a variant -> features")
    z.add_argument("--lines", required=True)
    z.add_argument("--manifest", default=None)
    z.add_argument("--state", required=True)
    z.add_argument("--out", required=True)
    r = sub.add_parser("profile", help="folder of flow tables -> profile and leakage tables")
    r.add_argument("--folder", required=True)
    r.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    spark = build_session(args.master, checkpoint_dir=args.checkpoint_dir)
    if args.job == "prepare":
        result = jobs.prepare_job(spark, jobs.read_flows(spark, args.train, f"{args.out}/rejected_train"),
                                  jobs.read_flows(spark, args.test, f"{args.out}/rejected_test"), args.out)
    elif args.job == "features":
        result = jobs.features_job(spark, args.splits, args.out)
    elif args.job == "baselines":
        result = jobs.baselines_job(spark, args.splits, args.out)
    elif args.job == "apply":
        flows = jobs.read_flows(spark, args.flows, f"{args.out}/rejected")
        result = jobs.apply_job(spark, flows, args.state, f"{args.out}/features")
    elif args.job == "profile":
        result = jobs.profile_job(spark, args.folder, args.out)
    else:
        manifest = spark.read.parquet(args.manifest) if args.manifest else None
        lines = spark.read.parquet(args.lines)
        if args.job == "ingest":
            result = jobs.ingest_exports_job(spark, lines, manifest, args.out)
        else:
            result = jobs.featurize_exports_job(spark, lines, args.state, args.out, manifest)
    print(json.dumps(result, default=str))


if __name__ == "__main__":
    main()
