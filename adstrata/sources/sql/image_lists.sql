-- Each image's last snapshot in each run, with the distinct creative ids that it lists.
SELECT id, fetched, list_distinct([
    entry ->> '$'
    FOR entry IN json_extract(if(json_valid(creatives), creatives, '[]'), '$[*]')
    IF json_type(entry) IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
]) AS listed
FROM offers
WHERE entity = 'adimages'
