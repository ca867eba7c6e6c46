"""The settings of a lakehouse deployment, read from a TOML file such as ``examples/lakehouse.toml``."""

from __future__ import annotations

import os
import tomllib
from dataclasses import dataclass
from pathlib import Path
from typing import get_args

from tierhouse.plans.cold_path import ColdPathSources
from tierhouse.sources.jdbc import Connection
from tierhouse.streaming.bronze import OtherFields


class ConfigError(ValueError):
    """Raised when the configuration is invalid or can't be read."""


@dataclass(frozen=True)
class LakehouseConfig:
    """Database name, storage location, and report and dimension sources for a lakehouse."""

    name: str
    location: str
    landing_folder: str
    sources: ColdPathSources
    other_fields: OtherFields = "typed"

    def __post_init__(self) -> None:
        if self.other_fields not in get_args(OtherFields):
            raise ConfigError(
                f"other_fields is one of {', '.join(get_args(OtherFields))}, not {self.other_fields!r}"
            )


def _build_connection(settings: dict) -> Connection:
    if "password" in settings:
        raise ConfigError(
            "Keep the password out of the file: name its environment variable in password_variable."
        )
    env_var = settings.pop("password_variable", None)
    if env_var and env_var not in os.environ:
        raise ConfigError(
            f"The environment variable {env_var}, which should hold the password, isn't set."
        )
    return Connection(**settings, password=os.environ[env_var] if env_var else None)


def read_config(path: str | Path) -> LakehouseConfig:
    """Load the ``lakehouse``, ``sources`` and ``connection`` TOML tables, mapping their keys to config class fields."""
    try:
        settings = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        sources = ColdPathSources(
            _build_connection(settings["connection"]), **settings["sources"]
        )
        return LakehouseConfig(**settings["lakehouse"], sources=sources)
    except KeyError as error:
        raise ConfigError(f"{path} lacks the table {error}") from error
    except (OSError, TypeError, tomllib.TOMLDecodeError) as error:
        raise ConfigError(f"{path}: {error}") from error
