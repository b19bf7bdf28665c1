SELECT * FROM {{job_popular_repos}}
