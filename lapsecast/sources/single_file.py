"""Export a table as a single file using parallel tasks."""

import shutil
from collections.abc import Callable
from itertools import accumulate
from pathlib import Path

from pyspark.sql import SparkSession

from lapsecast.sources import filesystem
from lapsecast.sources.workspace import new_scoped_temp_path, temporary_tables


def write_single_file(
    spark: SparkSession,
    write_parts: Callable[[str], None],
    path: str,
    header: str = "",
    footer: str = "",
    skip: int = 0,
) -> str:
    """Concatenate ``header``, the ordered part files and ``footer`` into ``path``, and return the path.

    ``write_parts`` must use Spark to write uncompressed text or CSV to the directory it receives. The first ``skip``
    bytes of the combined parts are dropped. On a mounted file system, a separate task copies each part to its offset.
    Other file systems allow only one writer per file, so the parts are streamed through the driver. If ``path``
    already exists, an error is raised and the file is left unchanged.
    """
    with temporary_tables(spark):
        write_parts(parts_dir := new_scoped_temp_path(spark, "parts"))
        part_names = sorted(
            filesystem.list_names(spark, parts_dir, "part-*"),
            key=lambda name: int(name.split("-")[1]),
        )
        part_sizes = {
            name: size
            for name in part_names
            if (size := filesystem.total_bytes(spark, f"{parts_dir}/{name}"))
        }
        source, target = (
            filesystem.mounted_path(spark, location) for location in (parts_dir, path)
        )
        if source and target:
            _concat_parts_on_executors(
                spark,
                source,
                part_sizes,
                target,
                header.encode(),
                footer.encode(),
                skip,
            )
        else:
            _concat_parts_on_driver(
                spark,
                [f"{parts_dir}/{name}" for name in part_sizes],
                path,
                header.encode(),
                footer.encode(),
                skip,
            )
    return path


def _concat_parts_on_executors(
    spark: SparkSession,
    parts_dir: str,
    part_sizes: dict[str, int],
    target: str,
    header: bytes,
    footer: bytes,
    skip: int,
) -> None:
    """Copy part files in parallel. Tasks are idempotent: a retry writes the same bytes at the same offset."""
    *offsets, end_offset = accumulate(part_sizes.values(), initial=-skip)
    Path(target).parent.mkdir(parents=True, exist_ok=True)
    with open(target, "xb") as output_file:
        output_file.write(header)
        output_file.seek(len(header) + max(end_offset, 0))
        output_file.truncate()
        output_file.write(footer)

    def copy_part(name_and_offset: tuple[str, int]) -> None:
        name, offset = name_and_offset
        with open(f"{parts_dir}/{name}", "rb") as part_file, open(
            target, "r+b"
        ) as output_file:
            part_file.seek(max(-offset, 0))
            output_file.seek(len(header) + max(offset, 0))
            shutil.copyfileobj(part_file, output_file)

    spark.sparkContext.parallelize(
        list(zip(part_sizes, offsets)), max(1, len(part_sizes))
    ).foreach(copy_part)


def _concat_parts_on_driver(
    spark: SparkSession,
    part_paths: list[str],
    path: str,
    header: bytes,
    footer: bytes,
    skip: int,
) -> None:
    file_system, hadoop_path = filesystem.resolve_path(spark, path)
    output_stream = file_system.create(hadoop_path, False)
    try:
        output_stream.write(header)
        for i, part_path in enumerate(part_paths):
            file_system, hadoop_path = filesystem.resolve_path(spark, part_path)
            part_stream = file_system.open(hadoop_path)
            try:
                part_stream.seek(0 if i else skip)
                part_stream.transferTo(output_stream)
            finally:
                part_stream.close()
        output_stream.write(footer)
    finally:
        output_stream.close()
