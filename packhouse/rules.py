"""Business rules for upload layout, file validation and staging."""

from __future__ import annotations

from dataclasses import dataclass

# File extensions accepted by the archive (ASCII case-insensitive).
ACCEPTED_EXTENSIONS = (
    "zip",
    "gz",
    "rar",
    "geojson",
    "json",
    "csv",
    "dwg",
    "pdf",
    "pbf",
    "kmz",
)

# Error messages shown to uploaders for a rejected file, in concatenation order.
UNKNOWN_EXTENSION_ERROR = "#ER01: file extension unknown; "
NOT_AUTHORIZED_ERROR = "#ER03: user not authorized or not select for this pack; "
MISSING_HASH_ERROR = "#ER04: hash not generated; "

# The content type comes from the pack's subfolder name: parcels, addresses, roads, blocks,
# buildings or documents. A file directly in the pack folder has no specific content type.
CONTENT_TYPES = ("lotes", "enderecos", "vias", "quadras", "edificacoes", "docs")
PARCELS_CONTENT_TYPE = "lotes"
ADDRESSES_CONTENT_TYPE = "enderecos"
DEFAULT_CONTENT_TYPE = "std"

# Spatial reference system assigned to delivered coordinates (SIRGAS 2000 / UTM zone 23S).
DEFAULT_SRID = 31983

# Levels of the jurisdiction hierarchy.
COUNTRY_LEVEL = 2
SUBDIVISION_LEVEL = 4
MUNICIPALITY_LEVEL = 8


@dataclass(frozen=True)
class UploadRules:
    """Upload layout: ``<base>/<user>[/<inbox>]/<jurisdiction>/_pk<N>[/<content type>]/<file>``."""

    base: str = "/home"
    inbox: str = "_inbox"
    manifest: str = "sha256sum.txt"
    notes: tuple[str, ...] = ("README.md", "README.txt")
    extensions: tuple[str, ...] = ACCEPTED_EXTENSIONS

    def __post_init__(self) -> None:
        object.__setattr__(self, "base", self.base.rstrip("/"))

    @property
    def reserved_names(self) -> tuple[str, ...]:
        """Names of sidecar files, which are not treated as part of a delivery."""
        return (self.manifest, *self.notes)

    def hashtype(self, mode: str) -> str:
        """Return the hash type label: the manifest's stem plus the mode, ``bin`` or ``text``."""
        return f"{self.manifest.removesuffix('.txt')}-{mode}"


@dataclass(frozen=True)
class StagingRules:
    """Settings for where registered files are extracted and whether parcel layers are loaded."""

    work_dir: str = "/srv/staging"
    database: str = "ingest1"
    load_parcels: bool = False
    srid: int = DEFAULT_SRID


DEFAULT_RULES = UploadRules()
DEFAULT_STAGING_RULES = StagingRules()
PARCEL_STAGING_RULES = StagingRules(load_parcels=True)
