SELECT CAST(row_number() OVER (ORDER BY downloads DESC NULLS LAST, id, modelId, author, sha, lastModified, private,
                                        gated, likes, library_name, pipeline_tag, createdAt) AS INTEGER) AS rank, *
FROM (SELECT DISTINCT * FROM hub_models)
QUALIFY rank <= 1000
