-- Each landed file with its status and, if it is readable, its list of records.
SELECT *, CASE WHEN json_valid(content) THEN content::JSON END AS document,
       json_extract(document, '$[*]') AS elements,
       CASE WHEN document IS NULL THEN 'invalid_json'
            WHEN json_type(document) <> 'ARRAY' THEN 'not_array'
            WHEN len([e FOR e IN elements IF json_type(e) IS DISTINCT FROM 'OBJECT']) > 0 THEN 'bad_element'
            WHEN len(elements) = 0 THEN 'empty'
            ELSE 'ok' END AS status,
       if(status = 'ok', elements, []) AS record_list
FROM landing_files
