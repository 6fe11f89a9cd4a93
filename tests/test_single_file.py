"""Tests for exporting a single file from multiple partitions."""

import pytest

from lapsecast.sources import filesystem
from lapsecast.sources.single_file import write_single_file


@pytest.mark.parametrize("is_mounted", [True, False])
@pytest.mark.parametrize("first", [25, 100])
def test_concatenates_part_files_in_order_and_rejects_overwrite(
    spark, tmp_path, monkeypatch, is_mounted, first
):
    if not is_mounted:
        monkeypatch.setattr(filesystem, "mounted_path", lambda *_: None)
    lines_df = (
        spark.range(0, 100, 1, 12)
        .where(f"id >= {first}")
        .selectExpr("concat(',é', id)")
    )
    output_path = tmp_path / "new folder" / "list.txt"
    write_single_file(spark, lines_df.write.text, str(output_path), "[", "]", skip=1)
    with pytest.raises(Exception, match="exists"):
        write_single_file(spark, lines_df.write.text, str(output_path))
    assert (
        output_path.read_text("utf-8")
        == "[" + ",".join(f"é{number}\n" for number in range(first, 100)) + "]"
    )
