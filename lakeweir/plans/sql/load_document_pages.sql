SELECT file_id, (generate_subscripts(texts, 1) - 1)::INTEGER AS page_no, file_path, unnest(texts) AS page_text,
       texts[1] IS NOT NULL AS readable
FROM (SELECT *, coalesce(string_split(try(decode(file_bytes)), chr(12)), [NULL]) AS texts
      FROM doc_files WHERE file_bytes IS NOT NULL)
