SELECT * FROM joined_reissues
