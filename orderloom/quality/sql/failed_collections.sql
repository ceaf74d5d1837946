SELECT run_id, resource_name, page_skip, http_status, cause FROM {{page_chains}} WHERE cause IS NOT NULL
