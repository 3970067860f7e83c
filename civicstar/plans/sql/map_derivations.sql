-- Event property maps as one row per entry, with count, sorted keys and values.
WITH p AS (SELECT event_id, CASE WHEN json_valid(props) AND json_type(props) = 'OBJECT'
                                 THEN json_keys(props) END AS ks, props FROM events),
mp AS (SELECT event_id, ks,
              CASE WHEN ks IS NOT NULL THEN list_transform(ks, lambda k: CASE WHEN json_type(props, '$."' || k || '"') = 'VARCHAR'
                        THEN json_extract_string(props, '$."' || k || '"') ELSE CAST(json_extract(props, '$."' || k || '"') AS VARCHAR) END) END AS vs
       FROM p),
x AS (SELECT event_id, ks, vs, CAST(len(ks) AS INTEGER) AS entry_count, list_sort(ks) AS keyset, list_sort(vs) AS valuelist FROM mp)
SELECT event_id, unnest(CASE WHEN len(ks) > 0 THEN ks ELSE [NULL] END) AS entry_key,
       unnest(CASE WHEN len(vs) > 0 THEN vs ELSE [NULL] END) AS entry_value,
       entry_count, keyset, valuelist FROM x
