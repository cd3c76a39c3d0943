"""Tests for the public release from a downstream consumer's perspective."""

import csv

from tests.support import assert_rows_equal, make_df, stopping_at, write_files
from thriftwatt.jobs.release import SCHEMA, publish_release
from thriftwatt.storage.release import Release

REGION = ' Haut, "Bas" '
HEADER = "date_fin;Code zone;Segment client;conso_lissee_tr_ref;conso_lissee_tn_ref\n"
FILES = {
    "consumption/1.csv": f"{HEADER}2023-01-08;1;Résidentiels;9;9\n2023-01-08;2;Résidentiels;1,5;2\n",
    "consumption/2.csv": f"{HEADER}2023-01-08;1;Résidentiels;1;2\n2023-01-08;2;Résidentiels;;7\n",
    "consumption/3.csv": "Indisponible",
    "weather/1.csv": 'Date;region (name);Température (°C)\n2023-01-02;" Haut, ""Bas"" ";3\n',
}


def publish(spark, base_dir):
    zones_df = make_df(
        spark, "supply_zones", [(zone_id, "name", REGION, 0, 0) for zone_id in (1, 2)]
    )
    return publish_release(
        zones_df,
        f"{base_dir}/consumption",
        f"{base_dir}/weather",
        f"{base_dir}/release",
    )


def read_csv(path):
    with path.open(encoding="utf-8", newline="") as csv_file:
        return list(csv.DictReader(csv_file))


def test_release_is_readable_as_plain_csv_via_manifest_and_lists_inputs(
    spark, tmp_path
):
    publish(spark, write_files(tmp_path, FILES))
    (entry,) = read_csv(max(tmp_path.glob("release/manifests/*.csv")))
    (row,) = read_csv(tmp_path / "release" / entry["file"])
    assert entry["n_rows"] == "1" and "part=residentiels/" in entry["file"]
    assert list(row.values()) == [
        REGION,
        "Résidentiels",
        "2023-01-08",
        "2",
        "2.5",
        "4.0",
        "true",
        "3.0",
    ]
    inputs = [
        row
        for path in tmp_path.glob("release/files/*/inputs/*.csv")
        for row in read_csv(path)
    ]
    input_metadata = sorted(
        (row["feed"][0], row["file_id"], row["delimiter"], row["lacks_column"])
        for row in inputs
    )
    assert list(map(" ".join, input_metadata)) == [
        "c 1 ; false",
        "c 2 ; false",
        "c 3 , true",
        "w 1 ; false",
    ]


def test_rerun_replaces_release_and_interrupted_run_leaves_it_unchanged(
    spark, tmp_path
):
    initial_rows = publish(spark, write_files(tmp_path, FILES)).read().collect()
    write_files(
        tmp_path, {"consumption/4.csv": f"{HEADER}2023-01-15;1;Entreprises;5;5"}
    )
    with stopping_at("manifests"):
        publish(spark, tmp_path)
    assert_rows_equal(
        Release(spark, f"{tmp_path}/release", SCHEMA).read(), initial_rows
    )
    republished_df = (
        publish(spark, tmp_path)
        .read()
        .select("region", "segment", "is_sober", "temp_moy")
    )
    assert_rows_equal(
        republished_df,
        [(REGION, "Résidentiels", True, 3.0), (REGION, "Entreprises", False, None)],
    )
