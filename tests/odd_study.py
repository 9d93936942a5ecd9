"""Generate a small random study with frequent malformed data, nulls, ties and boundary values.

All data is synthetic, including the deliberately corrupted files.
"""

from __future__ import annotations

import csv
import io
import json
import random
from pathlib import Path

from tests.support import append_parquet_file, day, read_table_rows
from trialmill.sources.schemas import (
    EVENT_FILE_SCHEMA,
    LOG_PAYLOAD_SCHEMA,
    TABLE_SCHEMAS,
)

EDGE_CASE_TEXTS = [
    "",
    " ",
    "n/a",
    "tab\there",
    'say "go", then\r\nwait',
    "back\\slash\\",
    "ends in return\r",
    "étoile 星 \U0001f31f",
    "#1F45FC",
    "correct",
    "instructions",
    "Correct",
    "a scanner_wait b scanner_wait",
]
KEY_CODES = [71, 89, 82, -1]
TOWER_CONDITIONS = [
    "PA_with_intermediate",
    "PA_without_intermediate",
    "PA_with_intermeidate",
]
TRIAL_TYPES = {
    "stopSignal": ["go"] * 5 + ["stop_success", "stop_failure"],
    "motorSelectiveStop": [
        *("crit_go", "crit_go", "crit_stop_success", "crit_stop_failure"),
        *("noncrit_signal", "noncrit_nosignal"),
    ],
    "stroop": ["congruent", "incongruent"] * 20 + ["Congruent", "a.b `c`"],
    "DPX": ["AX", "AY", "BX", "BY"],
    "surveyMedley": ["Q01", "Q09", "Q22", "Q35", "Q40", "Q1", "Q41"],
}
SCREENS = {
    "CCTHot": ["stim", "stim", "ITI", "feedback"],
    "DPX": ["cue", "probe", "probe", "fixation"],
    "WATT": ["to_hand", "to_board", "feedback", "ITI"],
    "twoByTwo": ["test_start_block", "gap", "other"],
    "rest": ["scanner_wait", "fmri_scanner_wait"],
}
METRICS = [
    *("fd_mean", "dvars_std", "dvars_vstd", "gsr_y", "fber", "tsnr", "snr"),
    *("qi_1", "cnr", "efc", "summary_gm_mean", "snr_total"),
]


class EdgeCaseStudy:
    def __init__(self, rule_tables: Path, seed: int):
        self.random = random.Random(seed)
        self.catalog = sorted(
            read_table_rows(rule_tables, "task_catalog"), key=lambda e: e["task"]
        )
        self.tasks = [entry for entry in self.catalog if entry["task"] != "rest"]
        self.questions = sorted(
            r["item_text"] for r in read_table_rows(rule_tables, "survey_codebook")
        )
        # The last two IDs sort differently in UTF-8 and UTF-16.
        self.subjects = [f"s{n}" for n in range(1, 39)] + ["s\uff21", "s\U0001f31f"]

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def pick(self, values, null_rate: float = 0.05):
        return None if self.chance(null_rate) else self.random.choice(values)

    def delivered(self, rows: list[dict], **run_fields) -> list[dict]:
        """Add row indices and timestamps to a run, injecting gaps, late arrivals and duplicates."""
        recorded_day = self.random.uniform(0, 100)
        row_idx = 0
        result = []
        for row in rows:
            row_idx += self.random.choice([1, 70, 5000]) if self.chance(0.03) else 0
            received_day = recorded_day + (40 if self.chance(0.1) else 0)
            timestamps = {
                "recorded_at": day(recorded_day),
                "received_at": day(received_day),
            }
            result += [{**run_fields, **row, **timestamps, "row_idx": row_idx}] * (
                3 if self.chance(0.05) else 1
            )
            row_idx += 1
        return result

    def screen(self, task: str, elapsed_ms: float) -> dict:
        pick = self.pick
        if self.chance(0.02):
            return {"trial_index": 1}
        return {
            "trial_id": pick(
                SCREENS.get(task, ["stim"]) * 4 + ["fixation", "instructions"]
            ),
            "trial_type": pick(["single-stim"] * 9 + ["text"]),
            "exp_stage": pick(["test", "test", "practice", "other"]),
            "time_elapsed": pick([elapsed_ms] * 9 + [elapsed_ms - 3000]),
            "block_duration": pick([500.0, 1000.0, 1500.5], 0.03),
            "stim_duration": pick([250.0, 1000.0]),
            "rt": pick([-1.0, 0.0, 420.0, 615.5] * 3 + [-700.0]),
            "key_press": pick(KEY_CODES),
            "correct_response": pick(KEY_CODES[:3]),
            "correct": pick(
                ["true", "FALSE", "1", "0.0", "0.5", "yes", " 1", "1d", "NaN"]
            ),
            "condition": pick(
                {
                    "WATT": TOWER_CONDITIONS,
                    "motorSelectiveStop": ["go", "stop", "ignore"],
                }.get(task, ["congruent", "incongruent"] * 12 + EDGE_CASE_TEXTS)
            ),
            "cue": pick(["double", "spatial"]),
            "flanker_type": pick(["congruent", "incongruent"]),
            "num_cards": pick([3, 4, 6]),
            "num_loss_cards": pick([1, 2]),
            "num_click_in_round": pick([0, 1, 2, 4, 7]),
            "gain_amount": pick([5.0, 10.0]),
            "loss_amount": pick([-20.0, -5.0]),
            "clicked_on_loss_card": pick([True, False]),
            "choice": pick(["smaller_sooner", "larger_later"]),
            "ss_trial_type": pick(["go", "go", "stop", "Stop"]),
            "ss_delay": pick([0.0, 250.0, 1000.0]),
            "item_text": pick(self.questions + [self.questions[0].upper()]),
            "coded_response": pick(range(6)),
            "response": pick(EDGE_CASE_TEXTS + ["incorrect"], 0.5),
            "text": pick(EDGE_CASE_TEXTS, 0.5),
            "task_switch": pick(["stay", "stay", "switch", "#1F45FC"]),
            "cue_switch": pick(["stay", "switch", "#1F45FC"]),
            "stim_color": pick(["red", "#1F45FC", "#1f45fc"]),
            "problem_id": pick(range(5)),
            "num_moves_made": pick([1, 1, 2]),
            "possible_responses": pick(["none", "None", "[71]"], 0.3),
        }

    def log(self, run_idx: int) -> tuple[str, list[dict]]:
        entry = self.catalog[run_idx % len(self.catalog)]
        n_rows = (
            150
            if run_idx < len(self.catalog)
            else self.random.choice([1, 2] + [12, 25] * 6)
        )
        rows = [
            self.screen(entry["task"], 500.0 * row_idx) for row_idx in range(n_rows)
        ]
        if entry["task"] == "twoByTwo":
            row_indices = self.random.sample(
                range(3, max(n_rows - 1, 3)), n_rows // 6 * 2
            )
            for n, row_idx in enumerate(row_indices[int(self.chance(0.15)) :]):
                rows[row_idx]["trial_id"] = "cue" if n % 2 else "stim"
        if self.chance(0.92):
            for row in rows[:3]:
                row["trial_id"] = self.pick(["fmri_trigger_wait"] * 4 + ["feedback"], 0)
        if self.chance(0.7):
            rows[-1]["trial_id"] = "end"
        exp_id = self.pick(
            [entry["exp_id"], entry["exp_id"] + "__fmri"] * 9 + ["go_nogo"], 0.1
        )
        for row in rows[:-1]:
            row["exp_id"] = exp_id
        label = self.pick(
            [entry["label"]] * 20 + [entry["label"] + "_redo", "stroop"], 0
        )
        folder = self.pick([f"{run_idx:03d}"] * 9 + [f"../{run_idx} 100%"], 0)
        return f"raw/{folder}/s{self.random.randrange(1, 14)}_{label}.csv", rows

    def repair(self, run_id: str) -> dict:
        return {
            "run_id": run_id,
            "offset_ms": self.pick([500.0, 925.0], 0.5),
            "rebuild_clock": self.pick([True, True, False], 0.2),
            "key_a": self.pick([71, 89], 0.3),
            "key_b": self.pick([82, 71], 0.3),
        }

    def events(self, task: str, worker_id: str) -> list[dict]:
        pick = self.pick
        n_rows = self.random.choice([1, 4] + [18, 30] * 12)
        null_rate = 0.1 if self.chance(0.1) else 0.0
        cutoff = self.random.randrange(n_rows)
        omitted_indices = (
            pick(
                [range(cutoff, n_rows), range(cutoff // 2), range(cutoff, cutoff + 4)],
                0.85,
            )
            or ()
        )
        if self.chance(0.05):
            omitted_indices = [n for n in range(n_rows // 3, n_rows) if n % 10 < 7]
        rows = []
        for row_idx in range(n_rows):
            trial_type = pick(TRIAL_TYPES.get(task, EDGE_CASE_TEXTS), null_rate)
            omitted = (
                row_idx in omitted_indices
                or self.chance(0.03)
                or "success" in (trial_type or "")
            )
            correct_key = pick([71, 89], null_rate)
            key_press = (
                -1
                if omitted
                else pick([correct_key] * 8 + [71] + [82] * bool(null_rate), null_rate)
            )
            response_times = [
                0.3,
                0.4,
                0.5,
                round(self.random.uniform(0.2, 0.9), 3),
            ] * 8 + [-0.7, 2.25, 9.0]
            rows.append(
                {
                    "worker_id": pick([worker_id], 0.01),
                    "onset": pick([2.0 * row_idx] * 9 + [2.0 * row_idx - 3, -0.0004]),
                    "duration": pick([0.5, 2.0, 2.0004, 2.5, -0.001]),
                    "response_time": (
                        None if omitted else pick(response_times, null_rate)
                    ),
                    "trial_id": pick(SCREENS.get(task, EDGE_CASE_TEXTS), null_rate),
                    "trial_type": trial_type,
                    "key_press": key_press,
                    "correct_response": correct_key,
                    "correct": pick([float(key_press == correct_key)], null_rate),
                    "condition": pick(TOWER_CONDITIONS),
                    "cue": pick(["double", "spatial"] * 9 + ["center"], null_rate),
                    "flanker_type": pick(["congruent", "incongruent"], null_rate),
                    "action": pick(["draw_card", "end_round", "-1"]),
                    "gain_amount": pick([5.0, 10.0]),
                    "loss_amount": pick([-10.0, -30.0]),
                    "gain_probability": pick([0.5, 2 / 3, 1e-7]),
                    "loss_probability": pick([0.5, 1 / 3]),
                    "choice": pick(
                        ["smaller_sooner", "larger_later"][cutoff % 4 == 0 :] + ["no"]
                    ),
                    "small_amount": pick([20.0] * 9 + [0.0, 0.001]),
                    "large_amount": pick([21.0, 40.0, 85.0]),
                    "later_delay": pick([0, 7, 180] * 3 + [-1, 2**31 - 1]),
                    "stopped": pick([omitted], null_rate),
                    "ss_delay": pick([0.0, 0.25, 0.3, 1.0], null_rate),
                    "coded_response": 0 if omitted else pick(range(1, 7), null_rate),
                    "switch_type": pick(
                        ["cue_stay", "cue_switch", "task_switch"], null_rate
                    ),
                }
            )
        if task == "WATT":
            for row in rows:
                row.update(planning=0, trial_id=pick(["to_board", "ITI"], null_rate))
            for n, row_idx in enumerate(
                sorted(self.random.sample(range(n_rows), n_rows // 8 * 2))
            ):
                rows[row_idx].update(
                    {"trial_id": "feedback"} if n % 2 else {"planning": 1}
                )
        return rows

    def event_path(self, worker_id: str, session: int, label: str) -> str:
        filename = f"sub-{worker_id}_ses-{session}_task-{label}_run-1_events.tsv"
        return f"sub-{worker_id}/ses-{session}/func/{filename}"

    def text_file(
        self, rows: list[dict], columns, separator: str, null_value: str
    ) -> str:
        """Serialise rows as CSV or TSV with a randomised header and common formatting errors."""
        header = [name for name in columns if self.chance(0.97)] + [
            "Screen Hz",
            "subject",
        ]
        self.random.shuffle(header)
        records = [[name.upper() if self.chance(0.1) else name for name in header]]
        for row in rows:
            cells = [
                null_value if row.get(name) is None else row[name] for name in header
            ]
            cells = [
                float(c) if type(c) is int and self.chance(0.3) else c for c in cells
            ]
            if self.chance(0.1):
                cells[self.random.randrange(len(cells))] = self.pick(
                    ["undefined", "7.5", "1e2"], 0
                )
            records.append(
                cells[:-3] if self.chance(0.05) else cells + ["x"] * self.chance(0.003)
            )
            records += [[]] * self.chance(0.03)
        if separator == "\t":
            lines = [
                "\t".join(" ".join(str(c).split()) for c in record)
                for record in records
            ]
        else:
            lines = []
            for record in records:
                csv.writer(buffer := io.StringIO()).writerow(record)
                lines.append(buffer.getvalue().removesuffix("\r\n"))
        newline = self.pick(["\n", "\r\n"], 0)
        return (
            "\N{BYTE ORDER MARK}" * self.chance(0.2)
            + newline.join(lines)
            + newline * self.chance(0.7)
        )

    def versions(self, path: str, content: str) -> list[dict]:
        """Generate intact, truncated, empty or null versions of a file, in random order and with duplicates."""
        corrupted = self.pick(
            [content[: self.random.randrange(len(content))]] * 4 + ["", "\n"], 0.15
        )
        contents = self.random.choice(
            [[content]] * 6 + [[corrupted, content], [content, corrupted]]
        )
        rows = [
            {"path": path, "received_at": day(n), "content": c}
            for n, c in enumerate(contents)
        ]
        return rows * (2 if self.chance(0.1) else 1)

    def report(self) -> str:
        edge_cases = ["0.3", True, None, float("nan"), [1, 2], {"fd_mean": 9}, 2]
        metrics = {
            name: self.pick(
                [0.5, 1.2, *[round(self.random.uniform(0, 1.4), 4)] * 30, *edge_cases],
                0,
            )
            for name in METRICS
            if self.chance(0.95)
        }
        report = {"limits": {"fd_mean": 7}, **metrics, "efc": 0.1, "FD_MEAN": 8}
        return json.dumps(
            [report] if self.chance(0.02) else report, indent=self.pick([2], 0.5)
        )

    def tables(self) -> dict[str, list[dict]]:
        table_names = (
            "trial_logs",
            "raw_files",
            "run_repairs",
            "task_events",
            "event_files",
        )
        table_names += ("scan_reports", "model_files", "scan_reviews", "manual_flags")
        tables = {name: [] for name in table_names}
        for i in range(200):
            run_id, rows = self.log(i)
            worker_id = run_id.rpartition("/")[2].partition("_")[0]
            tables["trial_logs"] += self.delivered(
                rows, run_id=run_id, worker_id=worker_id
            )
            tables["run_repairs"] += [self.repair(run_id)] * self.random.choice(
                [0, 0, 0, 1, 2]
            )
            if i < 110:
                text = self.text_file(
                    rows, LOG_PAYLOAD_SCHEMA, ",", self.pick(["", "NA", "nan"], 0)
                )
                tables["raw_files"] += self.versions(run_id, text)
        for worker_id in self.subjects:
            for entry in self.tasks:
                self.add_task(tables, worker_id, entry)
            for name in [
                *(f"task-{e['label']}_bold" for e in self.catalog),
                "T1w",
                "ANT_DPX",
            ]:
                folder = self.pick(
                    [f"sub-{worker_id}"] * 20 + [f"phantom-{worker_id}"], 0
                )
                for session in range(
                    self.random.choice([0, 1, 1, 2]) * ("twoBy" not in name)
                ):
                    path = f"{folder}/ses-{session}/stroop/sub-{worker_id}_{name}.json"
                    tables["scan_reports"] += self.versions(path, self.report())
        for i in range(60):
            label = self.pick([entry["label"] for entry in self.catalog], 0)
            variant = self.pick(["no_rt", "rt_centered"], 0)
            path = f"b{i}/{label}_lev1_output/task_{label}_rtmodel_{variant}"
            rows = [
                {"worker_id": self.pick(self.subjects), "note": t}
                for t in EDGE_CASE_TEXTS[:7]
            ]
            text = self.text_file(rows[: i % 8], ["worker_id", "note"], ",", "")
            tables["model_files"].append(
                self.versions(f"{path}/excluded_subject.csv", text)[-1]
            )
        for _ in range(400):
            tables["scan_reviews"].append(
                {
                    "subject": self.pick(range(1, 45)),
                    "session": self.pick([0, 1]),
                    "task": self.pick(
                        [e["label"] for e in self.catalog] + ["WATT", "T1w"]
                    ),
                    "good_on_final_check": self.pick(["yes", "yes", "no", "No", "no "]),
                }
            )
        for worker_id in [self.pick(self.subjects, 0) for _ in range(25)] + ["s99"] * 9:
            reason = self.pick(
                ["poor_performance_subjective_rating"] * 5 + ["Task", "fell.ill"], 0
            )
            flag = {"worker_id": worker_id, "task": self.pick(self.tasks, 0)["task"]}
            tables["manual_flags"].append({**flag, "reason": reason})
        tables["run_sessions"] = [
            {
                "run_id": run_id,
                "entered_at": day(n),
                "session": self.pick([0, 1, 1, 7], 0.1),
            }
            for run_id in sorted({row["run_id"] for row in tables["trial_logs"]})
            for n in range(self.random.choice([0, *[1] * 8, 2]))
        ] * 2
        return tables

    def add_task(
        self, tables: dict[str, list[dict]], worker_id: str, entry: dict
    ) -> None:
        task = entry["task"]
        for session in range(
            12 if worker_id == "s7" else self.random.choice([0, 2] + [1] * 14)
        ):
            path = self.event_path(worker_id, session, entry["label"])
            rows = self.events(task, worker_id)
            tables["task_events"] += self.delivered(rows, run_id=path, task=task)
        if self.chance(0.2):
            label = self.pick([entry["label"]] * 9 + ["rest", "stroop_DPX"], 0)
            path = self.event_path(worker_id, self.pick([0, 20], 0), label)
            path = self.pick(
                [path] * 9 + [f"{path}.bak", f"old/{path}", f"{path}\n"], 0
            )
            if all(path != existing["path"] for existing in tables["event_files"]):
                text = self.text_file(
                    self.events(task, worker_id), EVENT_FILE_SCHEMA, "\t", "n/a"
                )
                tables["event_files"] += self.versions(path, text)


def copy_rule_tables(source_dir: Path | str, target_dir: Path | str) -> None:
    for name in ("task_catalog", "drop_rules", "survey_codebook"):
        append_parquet_file(target_dir, name, read_table_rows(source_dir, name))


def write_edge_case_study(folder: Path, rule_tables: Path, seed: int = 1) -> None:
    """Write the edge-case study, splitting each table's rows randomly across two files."""
    study = EdgeCaseStudy(rule_tables, seed)
    copy_rule_tables(rule_tables, folder)
    for name, rows in study.tables().items():
        study.random.shuffle(rows)
        append_parquet_file(folder, name, rows[::2])
        append_parquet_file(folder, name, rows[1::2])


def write_study(folder: Path, rule_tables: Path | str, **tables: list[dict]) -> Path:
    """Write a study with the rule tables and the given rows, leaving all other tables empty."""
    copy_rule_tables(rule_tables, folder)
    for name in TABLE_SCHEMAS:
        append_parquet_file(folder, name, tables.get(name, []))
    return folder


def make_run_events(
    worker_id: str | None, task: str, rows: list[dict], run: str = "1"
) -> list[dict]:
    """Build one run's events by adding the run identifiers and a row index to each row."""
    run = {"worker_id": worker_id, "task": task, "run_id": f"{worker_id}/{task}/{run}"}
    return [{**run, "row_idx": n, **row} for n, row in enumerate(rows)]


def lines(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]
