"""Event ETL and quality control for brain-imaging studies."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import fields
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from trialmill.operators.cleaning import EtlRules
from trialmill.operators.design import REPETITION_TIME
from trialmill.plans.behavior_qc import QualityControl, run_behavior_qc
from trialmill.plans.design import write_design_matrices
from trialmill.plans.effects import report_effects
from trialmill.plans.erasure import StudyStore
from trialmill.plans.event_etl import run_event_etl
from trialmill.plans.ledger_store import LedgerStore
from trialmill.plans.lineage import trace_row_lineage
from trialmill.plans.release import release_events, write_change_log
from trialmill.plans.scan_quality import report_drift, run_scan_quality
from trialmill.plans.whole_study import run_study
from trialmill.queries.index import discover_queries
from trialmill.session import start_session
from trialmill.settings import DriftRules, EtlOptions, QcRules, ScanRules
from trialmill.sinks.outputs import Output
from trialmill.sources.deliveries import read_file_tree
from trialmill.sources.event_files import EVENT_TSV
from trialmill.sources.raw_logs import RAW_CSV
from trialmill.sources.review_sheet import read_review_sheets
from trialmill.sources.schemas import TABLE_SCHEMAS
from trialmill.sources.study import Study, create_empty_table

# File name glob for each table that can be read from a directory tree.
FILE_PATTERNS = {
    "raw_files": "*.csv",
    "event_files": "*_events.tsv",
    "scan_reports": "*.json",
    "model_files": "excluded_subject.csv",
    "scan_reviews": "*.csv",
}
# Dialects for tables whose files may be large enough to need splitting across Spark tasks.
DIALECTS = {"raw_files": RAW_CSV, "event_files": EVENT_TSV, "scan_reviews": RAW_CSV}

Settings = TypeVar("Settings", DriftRules, EtlOptions, QcRules, ScanRules)


def _build_settings(settings_cls: type[Settings], args: argparse.Namespace) -> Settings:
    values = {field.name: getattr(args, field.name) for field in fields(settings_cls)}
    return settings_cls(
        **{name: tuple(v) if isinstance(v, list) else v for name, v in values.items()}
    )


def event_etl(study: Study, args: argparse.Namespace) -> None:
    """Transform raw CSV logs into a cleaned log and an event file for each run."""
    rules = EtlRules.of(study, _build_settings(EtlOptions, args))
    run_event_etl(study["raw_files"], rules, Output(study.spark, args.output))


def release(study: Study, args: argparse.Namespace) -> None:
    """Transform raw CSV logs into the directory tree of event files used by quality control."""
    rules = EtlRules.of(study, _build_settings(EtlOptions, args))
    release_events(
        study["raw_files"],
        study["run_sessions"],
        rules,
        Output(study.spark, args.output),
    )


def design_matrices(study: Study, args: argparse.Namespace) -> None:
    """Build fMRI design matrices from task events."""
    output = Output(study.spark, args.output)
    write_design_matrices(
        study["task_events"], study["scan_reports"], output, args.repetition_time
    )


def refresh_ledger(study: Study, args: argparse.Namespace) -> None:
    """Update the exclusion ledger from a batch of events and report the changes."""
    store = LedgerStore(study, args.output, _build_settings(QcRules, args))
    store.load(Study(study.spark, args.delivery or args.study)["task_events"])
    if args.freeze:
        store.freeze()


def behavior_qc(study: Study, args: argparse.Namespace) -> None:
    """Apply scoring, truncation and exclusion rules, then write QC sheets and retention reports."""
    run_behavior_qc(
        study, Output(study.spark, args.output), _build_settings(QcRules, args)
    )


def scan_quality(study: Study, args: argparse.Namespace) -> None:
    """Summarise image-quality reports and list scans with excessive motion."""
    output = Output(study.spark, args.output)
    run_scan_quality(
        study["scan_reports"], study.catalog, output, _build_settings(ScanRules, args)
    )


def whole_study(study: Study, args: argparse.Namespace) -> None:
    """Build events from parsed logs and run quality control on them."""
    options = _build_settings(EtlOptions, args)
    rules = _build_settings(QcRules, args)
    run_study(study, args.output, options, rules, args.run_key)


def lineage(study: Study, args: argparse.Namespace) -> None:
    """Trace the lineage of every log row, whether or not it reaches the analysis."""
    output = Output(study.spark, args.output)
    trace_row_lineage(
        study, output, _build_settings(EtlOptions, args), _build_settings(QcRules, args)
    )


def change_log(study: Study, args: argparse.Namespace) -> None:
    """Report the changes that incoming event files would make to the stored events."""
    write_change_log(study, Output(study.spark, args.output))


def task_effects(study: Study, args: argparse.Namespace) -> None:
    """Report each response-time effect in the cohort, before and after quality control."""
    qc = QualityControl.of(study, _build_settings(QcRules, args))
    report_effects(qc, Output(study.spark, args.output), args.confidence)


def scanner_drift(study: Study, args: argparse.Namespace) -> None:
    """Detect days and scans whose image quality deviates from that of the preceding weeks."""
    output = Output(study.spark, args.output)
    report_drift(
        study["scan_reports"], study.catalog, output, _build_settings(DriftRules, args)
    )


def erase(study: Study, args: argparse.Namespace) -> None:
    """Erase subjects from the store in the output directory, copying the study on first use."""
    store = StudyStore(study.spark, args.output)
    if not store.versions.exists():
        store.fill(study)
    store.erase(
        study.spark.createDataFrame(
            [(worker_id,) for worker_id in args.subjects], "worker_id string"
        )
    )
    if stale_dirs := store.left_to_clear():
        message = "To complete the erasure, remove these earlier versions:"
        raise SystemExit("\n".join([message, *stale_dirs]))


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    overrides: dict[str, DataFrame] = {
        name: create_empty_table(spark, name) for name in args.without
    }
    for name, directory in args.files:
        files_df = read_file_tree(
            spark, directory, FILE_PATTERNS[name], DIALECTS.get(name)
        )
        overrides[name] = (
            read_review_sheets(files_df) if name == "scan_reviews" else files_df
        )
    args.job(Study(spark, args.study, overrides), args)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    query = discover_queries()[args.name]
    writes_files = "output" in inspect.signature(query).parameters
    result_df = query(
        spark, args.study, *([f"{args.output}/files"] if writes_files else [])
    )
    with Output(spark, args.output).publish() as version:
        version.write_table("result", result_df)


def _table_and_folder(text: str) -> tuple[str, str]:
    name, _, directory = text.partition("=")
    if name not in FILE_PATTERNS or not directory:
        raise argparse.ArgumentTypeError(
            f"expected TABLE=FOLDER with one of {list(FILE_PATTERNS)}"
        )
    return name, directory


def _add_location_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "study", help="folder with the study's tables, each as <name>.parquet"
    )
    parser.add_argument(
        "output", help="folder in which each run publishes a new version"
    )


def _add_job(
    subparsers, job: Callable, *settings_classes: type
) -> argparse.ArgumentParser:
    name = job.__name__.replace("_", "-")
    parser = subparsers.add_parser(
        name,
        help=job.__doc__,
        description=job.__doc__,
        epilog="\n\n".join(map(inspect.getdoc, settings_classes)),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.set_defaults(run=_run_job, job=job)
    _add_location_arguments(parser)
    parser.add_argument(
        "--files",
        type=_table_and_folder,
        action="append",
        default=[],
        metavar="TABLE=FOLDER",
        help="read a table from a tree of delivered files instead",
    )
    parser.add_argument(
        "--without",
        choices=list(TABLE_SCHEMAS),
        action="append",
        default=[],
        metavar="TABLE",
        help="take a table that the study does not have as empty",
    )
    for option, default in {
        f.name: f.default for cls in settings_classes for f in fields(cls)
    }.items():
        flag = "--" + option.replace("_", "-")
        if isinstance(default, bool):
            parser.add_argument(flag, action="store_true")
        elif isinstance(default, tuple):
            parser.add_argument(flag, type=type(default[0]), nargs="+", default=default)
        else:
            arg_type = float if default is None else type(default)
            parser.add_argument(
                flag, type=arg_type, default=default, help="default: %(default)s"
            )
    return parser


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="trialmill", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    _add_job(subparsers, event_etl, EtlOptions)
    _add_job(subparsers, release, EtlOptions)
    _add_job(subparsers, behavior_qc, QcRules)
    ledger_parser = _add_job(subparsers, refresh_ledger, QcRules)
    ledger_parser.add_argument(
        "--delivery", help="folder with the new task_events; default: the study"
    )
    ledger_parser.add_argument(
        "--freeze", action="store_true", help="compare later ledgers with this one"
    )
    design_parser = _add_job(subparsers, design_matrices)
    design_parser.add_argument(
        "--repetition-time", type=float, default=REPETITION_TIME, help="in seconds"
    )
    _add_job(subparsers, scan_quality, ScanRules)
    study_parser = _add_job(subparsers, whole_study, EtlOptions, QcRules)
    study_parser.add_argument(
        "--run-key", help="a restart with the same key reuses the finished events"
    )
    _add_job(subparsers, lineage, EtlOptions, QcRules)
    _add_job(subparsers, change_log)
    effects_parser = _add_job(subparsers, task_effects, QcRules)
    effects_parser.add_argument(
        "--confidence", type=float, default=0.95, help="of the intervals"
    )
    _add_job(subparsers, scanner_drift, DriftRules)
    _add_job(subparsers, erase).add_argument(
        "--subjects", nargs="+", required=True, metavar="WORKER_ID"
    )

    query_parser = subparsers.add_parser(
        "query", help="Run a ready-made query and store its result."
    )
    query_parser.set_defaults(run=_run_query)
    query_parser.add_argument("name", choices=list(discover_queries()), metavar="name")
    _add_location_arguments(query_parser)
    subparsers.add_parser("list", help="List the ready-made queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
    else:
        spark = SparkSession.getActiveSession() or start_session(
            f"trialmill {args.command}"
        )
        args.run(spark, args)
