import os

from kegline.sources.lake import list_layer_files, new_run_dir


def test_list_layer_files_skips_markers_and_siblings(spark):
    root = new_run_dir(spark, "listing")
    files = {
        "bronze/2026-06-01/directory.json": b"[1]",
        "bronze/2026-06-02/directory.json": b"[22]",
        "bronze/2026-06-02/_SUCCESS": b"",
        "bronze/2026-06-02/.tmp.crc": b"x",
        "bronze_old/2026-06-01/directory.json": b"[333]",
    }
    for rel, data in files.items():
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as fh:
            fh.write(data)
    got = sorted((r["relative_dir"], r["length"]) for r in list_layer_files(spark, "file://" + root + "/bronze").collect())
    assert got == [("2026-06-01", 3), ("2026-06-02", 4)]
