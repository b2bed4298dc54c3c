"""Table delivery for downstream consumers that rely only on a fixed path, format and schema."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from linkhealth.sources.folders import Folder, VersionStore
from linkhealth.sources.formats import FileFormat


@dataclass(frozen=True)
class DeliveryFolder:
    """An output folder that contains only the files of the latest delivery.

    Files are staged in `<path>.history` and swapped with the previous delivery using two renames.
    Earlier deliveries stay in the history; nothing is deleted. The swap is not atomic: the path is
    briefly missing between the renames, and object stores implement renames as copies. Read the
    folder only after the job has finished.
    """

    folder: Folder
    file_format: FileFormat
    partition_by: Sequence[str] = ()

    def require_own(self) -> None:
        """Raise `FileExistsError` if the folder has files but is not a committed delivery."""
        if self.folder.names() and not self.folder.is_committed():
            raise FileExistsError(
                f"{self.folder.path} holds files that were not delivered there"
            )

    def prepare(self, df: DataFrame) -> Folder:
        """Stage the next delivery without modifying the output path."""
        self.require_own()
        history = Folder(self.folder.spark, f"{self.folder.path.rstrip('/')}.history")
        version = VersionStore(history).following()
        self.file_format.write(df, version / "next", self.partition_by)
        (version / "next").commit()
        return version

    def hand_over(self, staged_version: Folder) -> None:
        """Archive the previous delivery and replace it with the one staged by `prepare`."""
        if self.folder.exists():
            self.folder.move_to(staged_version / "superseded")
        (staged_version / "next").move_to(self.folder)
