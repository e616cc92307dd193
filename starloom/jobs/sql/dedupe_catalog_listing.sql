SELECT * FROM (SELECT DISTINCT * FROM hub_models)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY downloads DESC NULLS LAST, lastModified DESC NULLS LAST,
                                                 sha DESC NULLS LAST, likes DESC NULLS LAST, createdAt DESC NULLS LAST,
                                                 modelId DESC NULLS LAST, author DESC NULLS LAST,
                                                 library_name DESC NULLS LAST, pipeline_tag DESC NULLS LAST,
                                                 gated DESC NULLS LAST, private DESC NULLS LAST) = 1
