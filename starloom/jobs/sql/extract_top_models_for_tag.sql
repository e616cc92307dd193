SELECT CAST(row_number() OVER (ORDER BY downloads DESC NULLS LAST, id, modelId, author, sha, lastModified, private,
                                        gated, likes, library_name, pipeline_tag, createdAt) AS INTEGER) AS rank, id,
       downloads, pipeline_tag, tags
FROM (SELECT DISTINCT * FROM hub_models WHERE list_contains(tags, 'text-generation'))
QUALIFY rank <= 1000
