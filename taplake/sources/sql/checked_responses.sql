-- Each distinct page response, with the reason why it is not a good page.
SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS document,
       CASE WHEN status_code IS DISTINCT FROM 200 THEN 'bad_status'
            WHEN document IS NULL THEN 'invalid_json'
            WHEN json_type(document) <> 'ARRAY' THEN 'not_array' END AS reason
FROM (SELECT DISTINCT * FROM api_pages)
