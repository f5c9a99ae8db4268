-- Query text stripped to ASCII letters, digits and white space, then trimmed.
SELECT request_id::BIGINT AS request_id, regexp_replace(regexp_replace(coalesce(query, ''), '[^A-Za-z0-9\t\n\x0B\f\r\x{85}\p{Z}]', '', 'g'), '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS cleaned FROM search_requests
