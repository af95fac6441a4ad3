"""Independent DuckDB SQL reference implementations of the ingest jobs, run against the input tables."""

_MIRROR_CTES = r"""
links AS (
    SELECT DISTINCT folder_id, url, http_status,
           'pr.' || unnest(regexp_extract_all(html, 'HREF="[^"]*/pr\.([^"/]+)"', 1)) AS file_name
    FROM listing_pages),
numbered_links AS (
    SELECT *, row_number() OVER (PARTITION BY folder_id ORDER BY file_name)::INTEGER AS position FROM links),
listed AS (
    SELECT folder_id, file_name, url || file_name AS file_url, position FROM numbered_links WHERE http_status = 200),
manifests AS (
    SELECT folder_id, CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS body
    FROM landed_files WHERE file_name = '_manifest.json'),
tracked AS (
    SELECT folder_id, member.key AS file_name, member.value ->> '$' AS version
    FROM manifests, json_each(body) AS member
    QUALIFY row_number() OVER (PARTITION BY folder_id, member.key ORDER BY member.id DESC) = 1),
reasons AS (
    SELECT folder_id, file_name, last_modified AS source_version, version AS tracked_version,
           CASE WHEN tracked.file_name IS NULL THEN 'new'
                WHEN last_modified IS NULL OR version IS NULL THEN 'unversioned'
                WHEN last_modified <> version THEN 'changed'
                WHEN landed_files.file_name IS NULL THEN 'lost'
                ELSE 'current' END AS reason
    FROM listed
    LEFT JOIN remote_files USING (folder_id, file_name)
    LEFT JOIN tracked USING (folder_id, file_name)
    LEFT JOIN landed_files USING (folder_id, file_name)
    UNION ALL
    SELECT folder_id, file_name, NULL, version, 'withdrawn'
    FROM tracked ANTI JOIN listed USING (folder_id, file_name)
    WHERE starts_with(file_name, 'pr.') AND folder_id IN (SELECT folder_id FROM listed)),
planned AS (
    SELECT folder_id, file_name, source_version, tracked_version,
           CASE reason WHEN 'withdrawn' THEN 'remove' WHEN 'current' THEN 'skip' ELSE 'fetch' END AS action, reason
    FROM reasons),
outcomes AS (
    SELECT folder_id, file_name, body, last_modified,
           CASE WHEN action = 'remove' THEN 'removed' WHEN action = 'skip' THEN 'skipped'
                WHEN http_status = 200 THEN 'saved' ELSE 'failed' END AS action
    FROM planned LEFT JOIN remote_files USING (folder_id, file_name)),
replaced AS (SELECT * FROM outcomes WHERE action IN ('saved', 'removed')),
synced_files AS (
    SELECT folder_id, file_name, body FROM landed_files ANTI JOIN replaced USING (folder_id, file_name)
    UNION ALL SELECT folder_id, file_name, body FROM replaced WHERE action = 'saved'),
synced_manifest AS (
    SELECT folder_id, file_name, version FROM tracked ANTI JOIN replaced USING (folder_id, file_name)
    UNION ALL SELECT folder_id, file_name, last_modified FROM replaced WHERE action = 'saved')"""

_RESPONSE_CTES = """
documents AS (
    SELECT *, CASE WHEN json_valid(body) THEN CASE WHEN json_type(body, '$.data') = 'ARRAY'
              THEN json_extract(body, '$.data[*]') END END AS elements
    FROM population_docs),
all_records AS (
    SELECT doc_id, http_status, record_no::INTEGER AS record_no, element ->> '$."Nation ID"' AS "Nation ID",
           element ->> '$.Nation' AS "Nation", element ->> '$.Year' AS "Year",
           element ->> '$.Population' AS "Population"
    FROM (SELECT doc_id, http_status, generate_subscripts(elements, 1) AS record_no, unnest(elements) AS element
          FROM documents)),
records AS (SELECT * EXCLUDE (http_status) FROM all_records WHERE http_status = 200)"""

INGEST_CTES = f"{_MIRROR_CTES}, {_RESPONSE_CTES}"

LISTING_FILE_NAMES_SQL = f"WITH {INGEST_CTES} SELECT * FROM listed"

LISTING_PREVIEW_SQL = f"""WITH {INGEST_CTES}
SELECT row_number() OVER (ORDER BY file_name, folder_id)::INTEGER AS position, folder_id, file_name
FROM listed ORDER BY file_name, folder_id LIMIT 2"""

MANIFEST_ENTRIES_SQL = f"""WITH {INGEST_CTES}
SELECT folder_id, file_name, version, landed_files.file_name IS NOT NULL AS is_landed
FROM tracked LEFT JOIN landed_files USING (folder_id, file_name)"""

SYNC_DRY_RUN_SQL = f"WITH {INGEST_CTES} SELECT * FROM planned"

LANDING_INVENTORY_SQL = f"""WITH {INGEST_CTES}
SELECT folder_id, file_name, strlen(body) AS size_bytes, tracked.file_name IS NOT NULL AS is_tracked
FROM landed_files LEFT JOIN tracked USING (folder_id, file_name) WHERE file_name <> '_manifest.json'"""

LANDING_SYNC_SQL = f"""WITH {INGEST_CTES}
SELECT folder_id, file_name, action, CASE WHEN action = 'saved' THEN strlen(body) END AS bytes_saved FROM outcomes
UNION ALL SELECT folder_id, NULL, 'refused', NULL FROM listing_pages ANTI JOIN listed USING (folder_id)"""

LANDING_SYNC_RESTART_SQL = f"""WITH {INGEST_CTES}
SELECT folder_id, file_name, strlen(body) AS size_bytes, sha256(body) AS sha256, version
FROM synced_files LEFT JOIN synced_manifest USING (folder_id, file_name) WHERE file_name <> '_manifest.json'"""

POPULATION_LANDING_SQL = f"""WITH {INGEST_CTES}
SELECT doc_id,
       CASE WHEN http_status <> 200 THEN 'http_error' WHEN body IS NULL OR NOT json_valid(body) THEN 'not_json'
            WHEN elements IS NULL THEN 'no_data' ELSE 'landed' END AS status,
       CASE WHEN http_status = 200 THEN len(elements) END::INTEGER AS record_count
FROM documents"""

EXTRACT_LINKS_SQL = f"WITH {INGEST_CTES} SELECT folder_id, http_status, file_name, position FROM numbered_links"

DISTINCT_FILE_NAMES_SQL = f"WITH {INGEST_CTES} SELECT DISTINCT file_name FROM listed"

FIRST_FILE_NAMES_SQL = f"{DISTINCT_FILE_NAMES_SQL} ORDER BY file_name LIMIT 2"

FILE_ADDRESSES_SQL = (
    f"WITH {INGEST_CTES} SELECT folder_id, file_name, file_url FROM listed"
)

SORTED_FILES_SQL = f"WITH {INGEST_CTES} SELECT folder_id, file_name FROM listed ORDER BY file_name, folder_id"

PROBE_VERSIONS_SQL = f"""WITH {INGEST_CTES}
SELECT folder_id, file_name, file_url, last_modified AS source_version
FROM listed LEFT JOIN remote_files USING (folder_id, file_name)"""

LOAD_MANIFEST_SQL = f"WITH {INGEST_CTES} SELECT * FROM tracked"

REMOVABLE_ENTRIES_SQL = f"{LOAD_MANIFEST_SQL} WHERE starts_with(file_name, 'pr.')"

DETECT_CHANGED_SQL = f"""WITH {INGEST_CTES}
SELECT folder_id, file_name, action, reason FROM planned WHERE action <> 'remove'"""

DETECT_REMOVED_SQL = f"""WITH {INGEST_CTES}
SELECT folder_id, file_name, tracked_version AS version FROM planned WHERE action = 'remove'"""

FETCH_FILES_SQL = f"""WITH {INGEST_CTES}
SELECT folder_id, file_name, http_status, last_modified AS version,
       CASE WHEN http_status = 200 THEN strlen(body) END AS size_bytes
FROM listed LEFT JOIN remote_files USING (folder_id, file_name)"""

UPDATE_MANIFEST_SQL = f"WITH {INGEST_CTES} SELECT * FROM synced_manifest"

COUNT_JSON_RECORDS_SQL = f"""WITH {INGEST_CTES}
SELECT doc_id, http_status, len(elements)::INTEGER AS record_count FROM documents"""

EXPLODE_RECORDS_SQL = (
    f'WITH {INGEST_CTES} SELECT doc_id, record_no, "Nation" AS nation FROM all_records'
)

FLATTEN_RECORDS_SQL = f"WITH {INGEST_CTES} SELECT * FROM records"
