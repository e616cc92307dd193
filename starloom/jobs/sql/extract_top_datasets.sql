SELECT CAST(row_number() OVER (ORDER BY downloads DESC NULLS LAST, id, author, sha, lastModified, private, gated,
                                        likes, createdAt, paperswithcode_id, description) AS INTEGER) AS rank, *
FROM (SELECT DISTINCT * FROM hub_datasets)
QUALIFY rank <= 500
