"""Tests for text archive ingestion. All lines are synthetic, and many are deliberately malformed."""

from pathlib import Path

from linkhealth import cli, schemas
from linkhealth.plans.loads import ingest_link_lines
from linkhealth.sources.archives import read_text_lines
from linkhealth.sources.folders import Folder, VersionStore
from tests.comparison import assert_rows
from tests.frames import make_dataframe


def write_files(root: Path, files: dict[str, list[str]], line_end: str = "\n") -> str:
    for name, lines in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(line_end.join(lines).encode())
    return str(root)


def read_current_version(workspace, table: str):
    return workspace.root.spark.read.parquet(
        VersionStore(workspace.root / table).current().path
    )


def test_link_ingestion_loads_valid_lines_and_quarantines_invalid_lines(
    spark, tmp_path, workspace
):
    valid = {
        "a,u,h": ("a", "u", "h"),
        "a,u,": ("a", "u", ""),
        ' a ,"x,""y""",""': (" a ", 'x,"y"', ""),
        'a,"u\\",\\N': ("a", "u\\", "\\N"),
        'a,"' + '""' * 50_000 + '",h': ("a", '"' * 50_000, "h"),
    }
    malformed = ["a,u", "a,u,h,", 'a,"u,h', 'a,u"v,h', 'a,"u"v,h', 'a, "u",h', " "]
    invalid = {
        **dict.fromkeys(malformed, "malformed"),
        ",u,h": "incomplete",
        'a,"",h': "incomplete",
    }
    header = "domain,url,producthandle"
    path = "2024/links 1+%.csv"
    lines = [header, *valid, "", header, *invalid, "a,u,h"]
    root = write_files(tmp_path / "link archive", {path: lines}, line_end="\r\n")

    records = ingest_link_lines(workspace, read_text_lines(Folder(spark, root)))

    loaded = [*valid.values(), valid["a,u,h"]]
    quarantined = [(path, reason, line) for line, reason in invalid.items()]
    assert_rows(read_current_version(workspace, "archived_links"), loaded)
    assert_rows(read_current_version(workspace, "quarantined_link_lines"), quarantined)
    assert_rows(
        records,
        [(path, "ok", *fields, None) for fields in loaded]
        + [(path, reason, None, None, None, line) for line, reason in invalid.items()],
    )


def test_legacy_import_merges_rows_and_preserves_commas_in_urls(
    spark, tmp_path, workspace
):
    week1 = ("2023-11-07", "2023-11-14")
    week2 = ("2023-11-14", "2023-11-21")
    week1_path, week2_path = (
        "startdate={}/enddate={}/load.txt".format(*dates) for dates in (week1, week2)
    )
    invalid_date_path = "startdate=2023-11-07/enddate=2023-11-31/load.txt"
    invalid_partition_paths = [
        "tmp/load.txt",
        "startdate=2023-11-07/load.txt",
        f"backup/{week1_path}",
    ]
    files = {
        week1_path: [
            "p1,superseded",
            'p2,a?size=s,m&q="x"',
            "p3,\\N",
            "p4,",
            "p5,superseded",
        ],
        week2_path: ["p1, padded", "", "no comma", ",no-id", "p1, padded"],
        **dict.fromkeys([invalid_date_path, *invalid_partition_paths], ["p9,u"]),
    }
    newer_row = ("p5", "current", "2024-01-16", "2024-01-23")
    workspace.publication.replace(make_dataframe(spark, [newer_row], schemas.REPAIRS))

    root = write_files(tmp_path / "legacy", files)
    cli.run(
        spark,
        [
            "import-legacy",
            f"--files=file://{root}/",
            "--workspace",
            workspace.root.path,
        ],
    )

    assert_rows(
        workspace.publication.read(),
        [
            ("p1", " padded", *week2),
            ("p2", 'a?size=s,m&q="x"', *week1),
            ("p3", None, *week1),
            ("p4", None, *week1),
            newer_row,
        ],
    )
    assert_rows(
        read_current_version(workspace, "quarantined_legacy_lines"),
        [
            (week2_path, "", "no_comma"),
            (week2_path, "no comma", "no_comma"),
            (week2_path, ",no-id", "no_id"),
        ]
        + [(invalid_date_path, "p9,u", "bad_date")]
        + [(path, "p9,u", "stray_path") for path in invalid_partition_paths],
    )
