"""Explicit schemas. The library never uses schema inference for external data."""

EARLIER_ENTRIES = """
    parent string, name string, isdir boolean, size bigint, modification timestamp,
    owner_name string
"""

UPLOAD_ENTRIES = f"{EARLIER_ENTRIES}, content binary"

UPLOAD_EVENTS = """
    event_id bigint, uploaded_at timestamp, received_at timestamp, username string,
    jurisd_osm_id bigint, pack_id bigint, ctype string, fpath string, fname string,
    size bigint, hash string
"""

AUTH_USERS = "username string, created_at timestamp"

DONATED_PACKS = "pack_id bigint, donor_id bigint, user_resp string, accepted_date date"

FILE_METADATA = """struct<
    fpath: string, username: string, jurisdiction_label: string, size: bigint,
    modification: timestamp, ext: string, hashtype: string
>"""

ORIGIN_CONFIG = "struct<staging_db: string>"

ORIGINS = f"""
    id bigint, jurisd_osm_id bigint, pack_id bigint, fhash string, fname string, ctype string,
    is_valid boolean, is_open boolean, fmeta {FILE_METADATA}, config {ORIGIN_CONFIG},
    kx_cmds array<string>
"""

STORE_FILES = "name string, size bigint, stored_at timestamp, content binary"

MANIFESTS = "path string, part bigint, n_files bigint, text string"

STAGING_STEPS = """
    origin_id bigint, step_no int, action string, source string, target string, srid int
"""

STAGED_FEATURES = """
    origin_id bigint, gid bigint, geom binary, srid int,
    ref string, street string, num string, area double
"""

DESCRIBED_FEATURES = """
    doc_id bigint, layer string, gid bigint, origin_id bigint, geom binary, srid int, ref string
"""

PACK_DESCRIPTORS = "doc_id bigint, pack_id bigint, body string"

CSV_DOWNLOADS = "download_id bigint, path string, fetched_at timestamp, body string"

COUNTRY_LIST = """
    abbrev string, osm_id bigint, jurisd_base_id bigint, name_en string, name string,
    wikidata_id bigint, ccc int, status_dataset string
"""

COUNTRIES = f"{COUNTRY_LIST}, local_prop string"

JURISDICTIONS = """
    osm_id bigint, jurisd_base_id bigint, jurisd_local_id bigint, name string,
    parent_abbrev string, abbrev string, wikidata_id bigint, lexlabel string,
    isolabel_ext string, ddd int, info string, admin_level int, parent_id bigint, name_en string
"""

KB_STATEMENTS = "subject string, predicate string, object string, lang string"

SUBDIVISION_FEED = """
    code string, item string, label_en string, label_es string, local_id string,
    osmid_min bigint, ldc string, country string
"""
