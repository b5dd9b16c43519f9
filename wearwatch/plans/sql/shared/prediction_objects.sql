-- Every prediction message, with `body` set if its payload is a JSON object, and `rul` if that is numeric.
SELECT *, CASE WHEN json_type(try_cast(text AS JSON)) = 'OBJECT' THEN text END AS body,
    CASE WHEN regexp_full_match(body ->> 'rul_pred', ' *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|[+-]?Infinity) *')
        THEN try_cast(body ->> 'rul_pred' AS DOUBLE) END AS rul
FROM (SELECT *, try(decode(payload)) AS text FROM prediction_messages)
