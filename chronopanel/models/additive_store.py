"""Persist fitted additive models with their settings, so that later sessions can load them for scoring.

A prediction depends only on its series' coefficients and its own row, so scoring needs no history or Python workers.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import SparkSession

from chronopanel.models.additive import AdditiveSpec, AdditiveModels
from chronopanel.models.additive_series import Seasonality
from chronopanel.panel import Panel, get_grain
from chronopanel.sources.storage import exists, read_text, write_text_atomic

_SETTINGS_FILE = "_settings.json"


@dataclass(frozen=True)
class StoredAdditiveModels:
    """`models` trained on data up to and including `train_end`, with the `logged` columns log-transformed."""

    models: AdditiveModels
    train_end: date
    logged: tuple[str, ...] = ()

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> StoredAdditiveModels:
        """Load the models that `write` saved at `path`."""
        if not exists(spark, f"{path}/{_SETTINGS_FILE}"):
            raise ValueError(f"{path} holds no complete table of additive models")
        settings = json.loads(read_text(spark, f"{path}/{_SETTINGS_FILE}"))
        spec_fields = settings["model"]
        spec_fields["changepoint_dates"] = tuple(
            map(date.fromisoformat, spec_fields["changepoint_dates"])
        )
        spec_fields["seasons"] = tuple(
            Seasonality(*season) for season in spec_fields["seasons"]
        )
        spec_fields["regressors"] = tuple(spec_fields["regressors"])
        panel = Panel(
            tuple(settings["keys"]), settings["time"], get_grain(settings["grain"])
        )
        models = AdditiveModels(
            AdditiveSpec(**spec_fields), panel, spark.read.parquet(path)
        )
        return cls(
            models, date.fromisoformat(settings["train_end"]), tuple(settings["logged"])
        )

    def write(self, path: str) -> StoredAdditiveModels:
        """Overwrite the models at `path`. The settings file is written last, so a partial write cannot be loaded."""
        spark = self.models.stored(path).table.sparkSession
        panel = self.models.panel
        settings = {
            "model": asdict(self.models.model),
            "keys": panel.keys,
            "time": panel.time,
            "grain": panel.grain.name,
            "train_end": self.train_end,
            "logged": self.logged,
        }
        write_text_atomic(
            spark,
            f"{path}/{_SETTINGS_FILE}",
            json.dumps(settings, default=date.isoformat),
        )
        return self.read(spark, path)
