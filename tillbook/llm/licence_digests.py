"""Precomputed fingerprints of the full public texts of long licences, by SPDX identifier.

Each line holds the identifier and the output of `canonical.compute_fingerprint` for the text. A
second line for the same licence covers the text without its "how to apply" appendix. The GNU texts
map to `-only` identifiers because only a notice, not the licence text, grants later versions.
"""

_FINGERPRINTS = """
Apache-2.0 apachelicens 8267 4426a547b4264070f686c0df9978fb807565f4df7c5d752101e55e4b893dfee4
Apache-2.0 apachelicens 7422 2c46a310bf49ee6562249dce3315af02734b9487d52d8267c3644481cc0a67c7
Artistic-1.0-Perl theartisticl 4832 e1fa9a11cce5cc6214496f02833af373a6b77897fa3287b804c2488f505d058c
BSD-3-Clause redistributi 1145 6f3cace02a6df9041aef9c2a334279febd77e3401e7cdb9fb15084d084079567
CC0-1.0 creativecomm 5564 985946756731d3cc669d63febcdf02b8dd049d92d16f0e70af6888f66093641d
GFDL-1.2-only gnufreedocum 16233 14cf50c3121553a0668b55598691bd44a57c1ceba0d0c3408023c1c89ccf7d6d
GFDL-1.3-only gnufreedocum 18245 096688847403a3114d09f0610187636a17a5d76e0e2801de2290f9b32fd1af47
GPL-1.0-only gnugeneralpu 9674 32aa9d8898cab6b0b2e0a2a056265b1bf811e32b0f7ef9ac6d5a16ef25b97754
GPL-1.0-only gnugeneralpu 7753 0bfda72425d4d18951679213413e15feb4740a4cc9cf06a7337bdb7441d84a42
GPL-2.0-only gnugeneralpu 14115 d66a325b63a9ce4dce79664fe81fd5d5b64d44d01f6b1ecc69cd3395eb2a297c
GPL-2.0-only gnugeneralpu 11955 fd809f3a3e138e7517a795941a4f995db4c78ed173fb4694c31b0c4a731ed2ef
GPL-3.0-only gnugeneralpu 27655 894e8564582e0a7f4af52c4d53f41b480ad88d73871df8041dab7962b5d160b8
GPL-3.0-only gnugeneralpu 25663 3dbd1fb3cbdab580a0e25f50ea1bbd6ee5b1de0b33602cb26462bd7342b7c14a
LGPL-2.0-only gnulibraryge 19891 a8c68c146edace0ba39a1cfd62a515dec3b6e4463c506896efd50c0f2c513510
LGPL-2.0-only gnulibraryge 18375 8c4c8e6b295f20556cc0d2ba4e2515eaeb128a58a932bcbe2a6ba36cbbdfcdb2
LGPL-2.1-only gnulessergen 20774 ee9b76cea32c902fd70e3018c492245e78f05227ed5745dc8adecb658d5e792f
LGPL-2.1-only gnulessergen 19260 b5b7f0e53b5d0cb31166db6eec298f0b28e1ec7da63eea32aec6d5e74df8b516
LGPL-3.0-only gnulessergen 5852 3fd8c609ab9d50abd8cf8a51de58489cc08be69be96b0cae8e720ee4670ed12a
MPL-1.1 mozillapubli 18613 8f0d9700d538df473a9c56d834100cf62c395f066f01c2d6359b1345371aba67
MPL-2.0 mozillapubli 11884 16d366056cbe43e85d04917d36a320a7ba5e98b6aa27dd4495b8d4d8848cbbcc
"""

FULL_TEXT_FINGERPRINTS = [
    (licence, prefix, int(length), digest)
    for licence, prefix, length, digest in map(
        str.split, _FINGERPRINTS.strip().splitlines()
    )
]
