"""Store models versioned by date and track which version is current."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date, datetime
from typing import Any

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from curbline.months import Month
from curbline.sources.files import FileSystemClient

_DATE_FORMAT = "%Y_%m_%d"
_MODEL_CARD_FILE = "card.json"


class ModelExists(FileExistsError):
    """Raised when the model directory for a date exists and overwrite was not requested."""


class ModelMissing(FileNotFoundError):
    """Raised when no model is saved for a date, or no model has been promoted."""


class ModelStore:
    """Saves and loads models under ``artifacts_root/name/YYYY_MM_DD``.

    The full pipeline is saved, including feature assembly, so it scores plain rows and cannot
    receive features in the wrong order. The model card, which records training details and metrics,
    is written last. A directory without one is an interrupted save and is not treated as a model.
    """

    def __init__(self, spark: SparkSession, artifacts_root: str, name: str = "yellow"):
        self.spark = spark
        self.root = f"{artifacts_root.rstrip('/')}/{name}"
        self._files = FileSystemClient(spark)

    def __contains__(self, day: date) -> bool:
        return self._files.exists(f"{self.folder(day)}/{_MODEL_CARD_FILE}")

    def folder(self, day: date) -> str:
        return f"{self.root}/{day:{_DATE_FORMAT}}"

    def dates(self) -> list[date]:
        card_paths = self._files.glob(f"{self.root}/*/{_MODEL_CARD_FILE}")
        return [
            datetime.strptime(path.split("/")[-2], _DATE_FORMAT).date()
            for path in card_paths
        ]

    def in_force(self, months: Iterable[Month]) -> dict[Month, date | None]:
        """Return the latest model date on or before the first day of each month."""
        model_dates = self.dates()
        return {
            month: max(
                (day for day in model_dates if day <= month.first_day), default=None
            )
            for month in months
        }

    def check_free(self, day: date, overwrite: bool) -> None:
        """Raise :class:`ModelExists` if :meth:`save` would, to fail fast before training."""
        if not overwrite and self._files.exists(self.folder(day)):
            raise ModelExists(
                f"{self.folder(day)} exists; ask to overwrite to replace it"
            )

    def save(
        self,
        model: PipelineModel,
        day: date,
        model_card: Mapping[str, Any],
        *,
        tables: Mapping[str, DataFrame] | None = None,
        overwrite: bool = False,
    ) -> str:
        """Save a model with any lookup ``tables`` it needs, and return its directory."""
        self.check_free(day, overwrite)
        model_dir = self.folder(day)
        writer = model.write()
        (writer.overwrite() if overwrite else writer).save(model_dir)
        for name, df in (tables or {}).items():
            df.write.parquet(f"{model_dir}/{name}")
        self._files.write_note(f"{model_dir}/{_MODEL_CARD_FILE}", dict(model_card))
        return model_dir

    def load(self, day: date) -> PipelineModel:
        self._require(day)
        return PipelineModel.load(self.folder(day))

    def card(self, day: date) -> dict[str, Any]:
        self._require(day)
        return self._files.read_note(f"{self.folder(day)}/{_MODEL_CARD_FILE}")

    def table(self, day: date, name: str) -> DataFrame:
        self._require(day)
        return self.spark.read.parquet(f"{self.folder(day)}/{name}")

    def promote(self, day: date) -> None:
        """Make a saved model the current version.

        Each promotion creates a new file named after the model, so readers never see a partially
        written pointer. The files also serve as the promotion history.
        """
        self._require(day)
        if self.current() != day:
            name = f"{len(self._promotions()):06}-{day:{_DATE_FORMAT}}"
            self._files.write_note(f"{self.root}/promotions/{name}", {})

    def current(self) -> date | None:
        """Return the date of the most recently promoted model, or None if there is none."""
        promotions = self._promotions()
        if not promotions:
            return None
        return datetime.strptime(promotions[-1].rpartition("-")[2], _DATE_FORMAT).date()

    def require_current(self) -> date:
        """Like :meth:`current`, but raises :class:`ModelMissing` if no model was promoted."""
        if (day := self.current()) is None:
            raise ModelMissing(f"no model in {self.root} has been promoted")
        return day

    def _promotions(self) -> list[str]:
        return self._files.glob(f"{self.root}/promotions/[0-9]*")

    def _require(self, day: date) -> None:
        if day not in self:
            raise ModelMissing(f"there is no model in {self.folder(day)}")
