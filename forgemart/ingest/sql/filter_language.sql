SELECT * FROM raw_repos WHERE lower(language) = 'python'
