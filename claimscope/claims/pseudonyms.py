"""Pseudonymisation settings, stored with the data so downstream jobs hash IDs consistently."""

import hashlib
import os
from dataclasses import dataclass

from pyspark.sql import Column, SparkSession

from claimscope.functions.columns import ColumnOrName
from claimscope.functions.text import sha_hash
from claimscope.sources.files import exists, read_json, write_json

_SETTINGS_FILE = "_pseudonyms.json"
_CHECK_ITERATIONS = 100_000


@dataclass(frozen=True)
class Pseudonyms:
    """Callable that hashes identifiers to `length` hex digits.

    The salt is read from the environment variable named by `salt_variable` to keep it out of
    command-line arguments and saved files.
    """

    length: int = 12
    salt_variable: str | None = None

    def __call__(self, value: ColumnOrName, missing: str | None = "unknown") -> Column:
        return sha_hash(value, length=self.length, salt=self._salt(), missing=missing)

    def settings(self) -> dict:
        """Return the settings to save. A PBKDF2 digest detects a wrong salt without exposing it."""
        salt = self._salt().encode()
        salt_digest = salt and hashlib.pbkdf2_hmac(
            "sha256", salt, b"pseudonyms", _CHECK_ITERATIONS, 8
        )
        return {
            "length": self.length,
            "salt_variable": self.salt_variable,
            "check": salt_digest.hex(),
        }

    def save(self, spark: SparkSession, directory: str) -> None:
        """Write the hash settings to a sidecar file in the table's directory."""
        write_json(spark, f"{directory}/{_SETTINGS_FILE}", self.settings())

    def require_for(self, spark: SparkSession, directory: str) -> "Pseudonyms":
        """Return this hasher, or raise `ValueError` if `directory` has different saved settings."""
        path = f"{directory}/{_SETTINGS_FILE}"
        if exists(spark, path) and read_json(spark, path) != self.settings():
            raise ValueError(
                f"{directory} was pseudonymised with another length or salt"
            )
        return self

    @classmethod
    def load(cls, spark: SparkSession, directory: str) -> "Pseudonyms":
        """Load the hasher saved in `directory`, or return the default if none was saved."""
        path = f"{directory}/{_SETTINGS_FILE}"
        if not exists(spark, path):
            return cls()
        settings = read_json(spark, path)
        return cls(settings["length"], settings["salt_variable"]).require_for(
            spark, directory
        )

    def _salt(self) -> str:
        salt = os.environ.get(self.salt_variable) if self.salt_variable else ""
        if self.salt_variable and not salt:
            raise ValueError(
                f"the environment variable {self.salt_variable} holds no salt"
            )
        return salt
